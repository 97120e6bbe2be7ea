"""End-to-end CLI tests on a synthetic study, from raw files to explanations."""

from pathlib import Path

import numpy as np
import pytest

from tests.support.awkward_tables import key
from tests.support.builders import tile, make_toy_backbone
from tests.support.compare import assert_rows_equal, rows
from tilevitals import cli
from tilevitals.sources.store import read_table

N_CLUSTERS = 30


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command and reads one output table. `@` expands to the study directory."""

    def run_command(command: str, table_name: str):
        output_dir = tmp_path / command.split()[0]
        cli.main(
            [*command.replace("@", f"{tmp_path}/").split(), "--out", str(output_dir)]
        )
        return read_table(spark, str(output_dir / table_name))

    return run_command


@pytest.fixture(autouse=True)
def study(tmp_path: Path) -> None:
    cluster_ids = range(N_CLUSTERS)
    text_files = {
        "survey.csv": ["DHSID,LATNUM,LONGNUM,Mean_BMI,Under5_Mortality_Rate,Wealth_bin"]
        + [f"{key(n)},{n},{n},{17 + n / 3},{1.5 * n},{n % 2}" for n in cluster_ids],
        "features.csv": ["DHSID, .1, .2"]
        + [f"{key(n)},{n},{np.sin(n)}" for n in cluster_ids[1:]],
        "exports/one.csv": ["Lat,Lon, , , ", "0,0,9,0,0"],
        "results/cnn/2024-01-01 10:00:00.txt": [
            "*** Accuracy on the Validation set: 0.5"
        ],
    }
    files = {name: "\n".join(lines).encode() for name, lines in text_files.items()} | {
        "toy.onnx": make_toy_backbone()
    }
    files |= {
        f"tiles/XA2016_2016/XA2016_2016_{n}.tfrecord": tile(key(n), n, side=6)
        for n in cluster_ids
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)


def test_pipeline_from_tiles_to_explanations(run, tmp_path):
    assert (
        run("audit --tiles @tiles --tile-side 6", "audit")
        .where("status = 'ok'")
        .count()
        == N_CLUSTERS
    )
    assert (
        run("cohort --survey @survey.csv --classes 3", "cohort")
        .where("label = 2")
        .count()
        == N_CLUSTERS / 3
    )
    assert (
        run(
            "convert --survey @cohort/cohort --tiles @tiles --tile-side 6", "manifest"
        ).count()
        == N_CLUSTERS
    )
    image_args = "--images @convert/images"
    cnn_args = "--outcome Wealth_bin --classes 2 --model cnn --with-country --crop --input-side 4 --epochs 1"
    predictions_df = run(
        f"experiment --survey @survey.csv {image_args} {cnn_args}", "predictions"
    )
    (evaluation,) = read_table(
        predictions_df.sparkSession, f"{tmp_path}/experiment/evaluations"
    ).collect()
    comparison_df = run("compare --experiments @experiment", "comparison").select(
        "eval_no", "accuracy", "mse"
    )
    assert_rows_equal(comparison_df, [(0, evaluation.accuracy, None)])
    scored_df = run(
        f"score {image_args} --saved-model @experiment/model", "predictions"
    )
    assert_rows_equal(
        scored_df.select("dhsid", "logits"),
        rows(predictions_df.select("dhsid", "logits")),
    )
    assert (
        len(
            run(f"saliency {image_args} --saved-model @experiment/model", "saliency")
            .first()
            .saliency
        )
        == 16
    )
    assert (
        run(
            f"capture {image_args} --backbone @toy.onnx --input-side 5", "outputs"
        ).count()
        == N_CLUSTERS
    )
    head_args = "--embeddings @capture/outputs --embedding-width 75 --model head --classes 1 --epochs 1"
    assert (
        run(f"experiment --survey @survey.csv {head_args}", "evaluations").first().n
        == N_CLUSTERS * 15 // 100
    )
    backbone_args = head_args.replace(
        "--embeddings @capture/outputs",
        f"{image_args} --backbone @toy.onnx --input-side 5",
    )
    assert (
        run(f"experiment --survey @survey.csv {backbone_args}", "predictions").count()
        == N_CLUSTERS
    )
    assert (
        run(f"overlays {image_args} --captured @capture/outputs", "overlays").count()
        == N_CLUSTERS
    )
    assert (
        run(
            f"explain {image_args} --backbone @toy.onnx --input-side 5", "overlays"
        ).count()
        == N_CLUSTERS
    )


def test_study_from_file_listing_and_downstream_comparisons(run, tmp_path):
    cli.main(
        ["list", "--folder", str(tmp_path / "tiles"), "--out", str(tmp_path / "list")]
    )
    study_cmd = "study --survey @survey.csv --tiles @list/files --tile-side 6 --input-side 2 --classes 2"
    assert run(study_cmd, "predictions").where("label = 1").count() == N_CLUSTERS / 2
    cv_cmd = "cross-validate --survey @survey.csv --images @study/images --input-side 2 --ridges 1 --folds 2"
    assert_rows_equal(
        run(cv_cmd, "evaluations").select("fold", "n"), [(0, 15), (1, 15)]
    )
    embed_cmd = (
        "embed --images @study/images --backbone @toy.onnx --input-side 2 --out @embed"
    )
    cli.main(embed_cmd.replace("@", f"{tmp_path}/").split())
    input_args = "--embeddings @embed/embeddings --embedding-width 12 --features @features.csv --n-features 2"
    assert (
        run(f"compare-inputs --survey @survey.csv {input_args}", "comparison")
        .where("n = 4")
        .count()
        == 4
    )


def test_convert_reports_skipped_counts(run, capsys):
    assert (
        run(
            "convert --survey @survey.csv --tiles @tiles --tile-side 7", "manifest"
        ).count()
        == 0
    )
    assert f"convert/skipped: {N_CLUSTERS} bad_band" in capsys.readouterr().out


def test_rejects_options_unsupported_by_model(run):
    with pytest.raises(SystemExit, match="no use for --epochs, --learning-rate"):
        run(
            "experiment --survey @survey.csv --images @tiles --epochs 500 --learning-rate 9 --tol 0.1",
            "settings",
        )


def test_feature_leaderboard_and_query_commands(run, data_root):
    table_args = "--survey @survey.csv --features @features.csv --n-features 2"
    assert run(
        f"key-features {table_args} --exports @exports", "keyed_features"
    ).first().dhsid == key(0)
    assert run(f"baselines {table_args}", "evaluations").count() == 5
    assert (
        run("leaderboard --results @results", "leaderboard").first().best_accuracy
        == 0.5
    )
    query_name = "urban_rural_histogram"
    assert (
        run(
            f"query --name survey.{query_name} --tables {data_root / 'sf0.001'}",
            query_name,
        ).count()
        == 20
    )
