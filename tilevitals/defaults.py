"""Default sizes and class thresholds for the study. Every job accepts them as parameters."""

SEED = 231
VALIDATION_FRACTION = 0.15
BATCH_SIZE = 16
EPOCHS = 10

TILE_SIZE = 511
INPUT_SIZE = 224
N_FEATURES = 3999
EMBEDDING_WIDTH = 768

BMI_COLUMN = "mean_bmi"
MORTALITY_COLUMN = "under5_mortality_rate"
VACCINATION_COLUMN = "fully_vaccinated_children_rate"
OUTCOME_COLUMNS = (BMI_COLUMN, "median_bmi", MORTALITY_COLUMN, VACCINATION_COLUMN)

# Inclusive upper bounds of classes 0 and 1; anything greater is class 2.
BMI_THRESHOLDS = (19.9, 24.9)
MORTALITY_THRESHOLDS = (16.6, 33.2)
CLASS_THRESHOLDS = {
    BMI_COLUMN: BMI_THRESHOLDS,
    "median_bmi": BMI_THRESHOLDS,
    MORTALITY_COLUMN: MORTALITY_THRESHOLDS,
}
