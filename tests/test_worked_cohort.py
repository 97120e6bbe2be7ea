"""Test queries on the cohort and its inputs against hand-computed results for a small synthetic dataset."""

from math import inf, nan

import pytest

from tests.support.builders import day, frame
from tests.support.compare import assert_rows_equal
from tests.test_worked_examples import ACCURACY, MATRIX
from tilevitals.operators.histograms import joint_histogram
from tilevitals.queries import datasets, features, logs, streams, survey, tiles

A1 = "XA201600000001"
A2 = "XA201600000002"
A3 = "XA201000000003"
A4 = "XA201000000004"
A5 = "XA201000000005"
B1 = "XB200400000001"
B2 = "XB200400000002"
B3 = "XB200800000003"
C1 = "XC201200000001"
# Row ID, key, latitude, longitude, mean BMI, mortality, vaccination. XA has more rows in 2010 but more valid BMIs in
# 2016, and XB's years tie. The cohort's BMIs are thus 18, 20, 22, 24, 26 and 30; the middle four are the quintile edges.
SURVEY_ROWS = [
    (1, A1, 0.0, 0.0, 18.0, 10.0, 20.0),
    (2, A1, 0.0, 0.0, 20.0, 10.0, 20.0),
    (3, A2, 1.0, 2.0, 30.0, 50.0, 100.0),
    (4, A3, 0.0, 0.0, 19.9, 12.0, 24.0),
    (5, A4, 0.0, 0.0, 21.0, 11.9, 100.0),
    (6, A4, 0.0, 0.0, nan, 0.0, 500.0),
    (7, A5, nan, 1.0, None, 60.0, 0.0),
    (8, B1, 0.0, 0.0, 22.0, nan, 50.0),
    (9, B2, 1.0, None, 26.0, inf, 50.0),
    (10, B3, 50.0, 50.0, 19.0, 30.0, None),
    (11, B3, -3.0, 9.0, 24.9, None, None),
    (12, C1, 1.0, 2.0, 24.0, None, None),
    (13, None, 0.0, 0.0, 23.0, None, None),
]
FEATURE_VECTOR = [float(number) for number in range(127)]
FEATURE_ROWS = [
    (1, A1, FEATURE_VECTOR),
    (2, A1, FEATURE_VECTOR[::-1]),
    (3, B1, None),
    (4, B1, FEATURE_VECTOR),
    (5, A3, []),
    (6, A4, FEATURE_VECTOR),
]
FEATURE_ROWS += [(7, B2.lower(), FEATURE_VECTOR), (8, None, FEATURE_VECTOR)]
TILE_FILES = [
    ("XA2016_2016/XA2016_2016_1.tfrecord", b"abc"),
    ("XA2010_2010/XA2016_2016_retry_2.tfrecord", b""),
    ("XA2016_2016/XA2016_2016_123456789.tfrecord", b"a"),
    ("XA2016_2016_1 (1).tfrecord", b"ab"),
]
IMAGE_NAMES = [f"{A1}.npy", f"{A1}.old.npy", f"{B1}.npy.tmp", f"{C1}.npy"]
CONSTANT_EMBEDDING = [0.5] * 32
EMBEDDING_ROWS = [
    (f"{A1}.npy", CONSTANT_EMBEDDING),
    (f"{B1}.x.npy", CONSTANT_EMBEDDING),
    ("xa1.npy", CONSTANT_EMBEDDING),
    (A2, CONSTANT_EMBEDDING[1:]),
    (C1, [nan] * 32),
]
FEATURE_CSV_LINE = "1.5,-2e1,999," + ",".join(map(str, range(127)))
FEATURE_CSV = "\n".join(
    [
        FEATURE_CSV_LINE,
        FEATURE_CSV_LINE,
        "",
        f"{FEATURE_CSV_LINE}\r",
        FEATURE_CSV_LINE[4:],
        f"NaN{FEATURE_CSV_LINE[3:]}",
        f" {FEATURE_CSV_LINE}",
        f"{FEATURE_CSV_LINE},1",
    ]
)
LOG_FILES = {
    "results/vit/b.txt": f"{ACCURACY} 0.7\n{MATRIX}\n[[1. 7.]\n [3. 5.]]\n{MATRIX} [[1. 2. 3.]]",
    "results/vit/a.txt": f"{ACCURACY} nan\n{ACCURACY} 0.7\n{ACCURACY} 7e-1",
    "results/vit/c.txt": f"{ACCURACY} nan",
    "results/cnn/d.log": f"{ACCURACY} 0.9\n{MATRIX} cut\n0.5{MATRIX} [[9. 0.] [0. 0.]]",
    "results/cnn/e.txt.bak": f"{ACCURACY} 1e-1",
}


def make_histogram_rows(
    layout: str, n_bins: int, upper_bound: float, counts: dict[int, int]
) -> list[tuple]:
    max_count = max(counts.values())
    return [
        (
            layout,
            n,
            n * upper_bound / n_bins,
            counts.get(n, 0),
            counts.get(n, 0) / max_count,
        )
        for n in range(n_bins)
    ]


EXPECTED = {
    # Bins have width 4 from 20 and width 2 from 10. 500 and 60 are paired with zeros and must not extend the ranges.
    survey.vaccination_mortality_density: [
        *[(0, 0, 2), (1, 1, 1), (19, 0, 1), (19, 19, 1)],
        *[(0, -1, 2), (1, -1, 1), (19, -1, 2)],
        *[(-1, 0, 3), (-1, 1, 1), (-1, 19, 1)],
    ],
    survey.mortality_histograms: [
        *make_histogram_rows(
            "data_range", 20, 60.0, {0: 1, 3: 3, 4: 1, 10: 1, 16: 1, 19: 1}
        ),
        *make_histogram_rows("fixed_range", 30, 50.0, {0: 1, 6: 2, 7: 2, 18: 1, 29: 1}),
    ],
    survey.cohort_quintile_counts: [
        *[("XA", 0, "2016", 2, 2 / 3), ("XA", 4, "2016", 1, 1 / 3)],
        *[
            ("XB", 1, "2004", 1, 0.5),
            ("XB", 3, "2004", 1, 0.5),
            ("XC", 2, "2012", 1, 1.0),
        ],
    ],
    # Without XC the quintile edges are 19.6, 21.2, 23.6 and 26.8.
    survey.regional_cohort: [
        *[
            (1, A1, "XA", "2016", 18.0, 0),
            (2, A1, "XA", "2016", 20.0, 1),
            (3, A2, "XA", "2016", 30.0, 4),
        ],
        *[(8, B1, "XB", "2004", 22.0, 2), (9, B2, "XB", "2004", 26.0, 3)],
    ],
    survey.cohort_input_coverage: [
        ("XA", "2016", 2, 2, 1, 1, 1, 0),
        ("XB", "2004", 2, 0, 0, 1, 0, 1),
        ("XC", "2012", 1, 0, 1, 0, 0, 0),
    ],
    features.clusters_missing_features: [
        *[(B3, 0, -3.0, 9.0, 24.9), (A2, 1, 1.0, 2.0, 30.0), (C1, 2, 1.0, 2.0, 24.0)],
        *[(B2, 3, 1.0, None, 26.0), (A5, 4, None, 1.0, None)],
    ],
    features.ingest_feature_csv: [
        ("features/a b.csv", line_no, 1.5, -20.0, FEATURE_VECTOR) for line_no in (2, 4)
    ],
    tiles.catalog_tile_files: [
        (TILE_FILES[0][0], "XA2016_2016", A1, 3, True, True),
        (TILE_FILES[1][0], "XA2010_2010", A2, 0, False, True),
        (TILE_FILES[2][0], "XA2016_2016", "XA2016123456789", 1, True, False),
        (TILE_FILES[3][0], "", "XA20160001 (1)", 2, False, False),
    ],
    datasets.assemble_fusion_features: [
        (
            f"{A1}.npy",
            A1,
            [*CONSTANT_EMBEDDING, 1.0, 0.0, 0.0],
            [*CONSTANT_EMBEDDING, *FEATURE_VECTOR],
        ),
        (f"{B1}.x.npy", B1, [*CONSTANT_EMBEDDING, 0.0, 1.0, 0.0], None),
        ("xa1.npy", "xa1", None, None),
    ],
    # Odd multiples of 1/8 are rounding ties at two decimals and use half-even rounding.
    logs.confusion_heatmap_report: [
        *[
            ("results/vit/b.txt", 0, *cell)
            for cell in [(0, 0, 1, 0.12, 0.62), (0, 1, 7, 0.88, None)]
        ],
        *[
            ("results/vit/b.txt", 0, *cell)
            for cell in [(1, 0, 3, 0.38, None), (1, 1, 5, 0.62, 0.12)]
        ],
        *[
            ("results/cnn/d.log", 1, *cell)
            for cell in [(0, 0, 9, 1.0, None), (0, 1, 0, 0.0, None)]
        ],
        *[
            ("results/cnn/d.log", 1, *cell)
            for cell in [(1, 0, 0, None, None), (1, 1, 0, None, 1.0)]
        ],
    ],
    streams.stream_survey_labels: [
        *[
            (A1, 2, 20.0, 1, 2),
            (A2, 3, 30.0, 2, 1),
            (A3, 4, 19.9, 0, 1),
            (A4, 6, None, None, 2),
        ],
        *[
            (A5, 7, None, None, 1),
            (B1, 8, 22.0, 1, 1),
            (B2, 9, 26.0, 2, 1),
            (B3, 11, 24.9, 1, 2),
            (C1, 12, 24.0, 1, 1),
        ],
    ],
    streams.stream_model_leaderboard: [
        ("vit", 2, "results/vit/a.txt", 1, 0.7),
        ("cnn", 1, "results/cnn/e.txt.bak", 0, 0.1),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("cohort")
    tables = {
        "survey_clusters": [
            (*row[:2], 2000, *row[2:4], "R", row[4], None, *row[5:])
            for row in SURVEY_ROWS
        ],
        "location_features": FEATURE_ROWS,
        "tile_files": [(path, day(1), content) for path, content in TILE_FILES],
        "image_files": [(name, day(1), b"") for name in IMAGE_NAMES],
        "image_embeddings": EMBEDDING_ROWS,
        "csv_files": [
            (path, day(1), FEATURE_CSV)
            for path in ("features/a b.csv", "surveys/a.csv")
        ],
        "run_logs": [(path, day(1), content) for path, content in LOG_FILES.items()],
    }
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, query):
    assert_rows_equal(query(spark, example_dir), EXPECTED[query])


def test_joint_histogram_puts_constant_column_in_middle_bin(spark):
    """x spans 6.5 to 7.5. y spans 0 to 4, and the last bin includes its upper edge."""
    points_df = frame(
        spark,
        "x double, y double",
        [(7.0, 0.0), (7.0, 3.0), (7.0, 4.0), (9.0, None), (inf, 99.0)],
    )
    assert_rows_equal(
        joint_histogram(points_df, "x", "y", 4),
        [(2, 0, 1), (2, 3, 2), (2, -1, 3), (-1, 0, 1), (-1, 3, 2)],
    )
    assert_rows_equal(joint_histogram(points_df.limit(0), "x", "y", 4), [])
