"""Small edge-case datasets for every table. All content, including the corrupt files, is synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.builders import (
    day,
    field,
    npy,
    npy_with_header,
    make_random_image,
    record,
    tile,
)
from tilevitals.queries.tables import EMBEDDING_WIDTH, N_FEATURES

NAN, INF = math.nan, math.inf


def key(number: int, survey: str = "XA2016") -> str:
    return f"{survey}{number:08d}"


def _make_survey_rows() -> list[tuple]:
    valid_rows = [
        (
            key(n),
            2016,
            1 + n / 7,
            -3 + n / 3,
            "RU"[n % 2],
            17 + 0.27 * n,
            18.0 + n,
            1.3 * n,
            2.0 * n,
        )
        for n in range(40)
    ]
    edge_case_rows = [
        (key(1), 2016, 1.0005, 2.0015, "U", 30.0, 30.0, 40.0, 10.0),
        (key(2), 2016, NAN, 5.0, " U", NAN, None, NAN, None),
        (key(3), 2015, 0.0, 0.0, "u", 19.9, 19.9, 16.6, 0.0),
        (key(4), None, -0.0, 0.0, None, 24.9, 24.9, 33.2, 100.0),
        (key(5), 2016, 90.0, -180.0, "R", None, 20.0, 50.0, 55.0),
        (key(6), 2016, 90.5, 10.0, "R", INF, -INF, INF, 55.0),
        (key(41), 2016, None, None, "R", 36.0, 20.0, 35.0, 55.0),
        (key(42), 2016, -0.25, None, "R", 35.0, 20.0, 51.0, 55.0),
        (key(1, "XB2010"), 2010, -10.0, -0.01, "R", 22.0, 22.0, 4.0, 5.0),
        (key(1, "XB2004"), 2004, -11.0, 20.0, "U", 23.0, 22.0, 8.0, 6.0),
        (key(2, "XB2010"), 2011, -12.0, 20.0, "U", None, 22.0, None, 6.0),
        (key(1, "XC1999"), 1999, -13.0, 21.0, "R", NAN, None, None, None),
        (key(1, "xa2016"), 2016, 3.0, 3.0, "R", 21.0, 21.0, 9.0, 7.0),
        (key(7) + " ", 2016, 3.0, 3.0, "R", 21.0, 21.0, 9.5, 7.0),
        (" " + key(7), 2016, 3.0, 3.0, "R", 21.0, 21.0, 9.7, 7.0),
        ('XA2016,"quoted"\\', 2016, 4.0, 3.0, "", 26.0, 21.0, 36.0, 7.0),
        ("XA2016\nsecond line", 2016, 5.0, 3.0, "R", 27.0, 21.0, 37.0, 7.0),
        ("XDR2012-17", 2012, 6.0, 3.0, "R", 18.0, 21.0, 2.0, 7.0),
        ("ØE201500000303", 2015, 7.0, 3.0, "U", 25.0, 21.0, 3.0, 7.0),
        ("XE-202-100", 2021, 8.0, 3.0, "U", 25.5, 21.0, 3.5, 7.0),
        ("", 2016, 9.0, 3.0, "U", 20.5, 21.0, 4.5, 7.0),
        (None, 2016, 10.0, 3.0, "U", 20.0, 21.0, 45.0, 7.0),
        (None,),
    ]
    return [(3 * i, *row) for i, row in enumerate(valid_rows + edge_case_rows)][::-1]


def _make_vector(seed: int, length: int) -> list[float]:
    return np.random.default_rng(seed).normal(seed / 40, 1, length).round(3).tolist()


def _make_location_feature_rows() -> list[tuple]:
    vector = _make_vector(99, N_FEATURES)
    invalid_rows = [
        (key(7), None),
        (key(8), []),
        (key(9), vector[1:]),
        (key(10), [NAN, *vector[1:]]),
    ]
    invalid_rows += [
        (key(11), [*vector[1:], None]),
        (key(12), [-INF, *vector[1:]]),
        (key(13), [*vector, 1.0]),
    ]
    valid_rows = [(key(n), _make_vector(n, N_FEATURES)) for n in range(34)]
    key_edge_cases = [
        (key(0), vector),
        (key(1), None),
        (None, vector),
        (key(900), vector),
        (key(1, "XB2010"), vector),
    ]
    return [
        (row_id, *row)
        for row_id, row in enumerate(invalid_rows + valid_rows + key_edge_cases)
    ][::-1]


def _make_csv_file_rows() -> list[tuple]:
    header = "DHSID,DHSYEAR,LATNUM,LONGNUM,URBAN_RURA,Mean_BMI,Median_BMI,Under5_Mortality_Rate"
    survey_a = [
        f"{header},Fully_Vaccinated_Children_Rate",
        f"{key(1)},2016,1.5,-.5,U,2.15e1,+20.,NA,NaN",
        f'"{key(50)}","2016","1.5","","",,,,',
        "",
        f" {key(51)} ,NA,1,2,NA,20,20,1,1",
        f"{key(52)},2016.0,1,2,U,20,20,1,1",
        f"{key(52)},1234567890,1,2,U,20,20,1,1",
        f"{key(52)},2016, 1,2,U,20,20,1,1",
        f'{key(52)},2016,1,2,U,"20,5",20,1,1',
        f"{key(52)},2016,1,2,U,1e999,20,1,1",
        f"{key(52)},2016,1,2,U,20d,20,1,1",
        f"{key(52)},2016,1,2,U,nan,Infinity,1,1",
        f'{key(52)},2016,1,2,"U,20,20,1,1',
        f"{key(52)},2016,1,2,U,20,20,1",
        f"{key(52)},2016,1,2,U,20,20,1,1,",
        '"",2016,1,2,U,20,20,1,1',
        '"a ""b"", c",2016,1,2,"""",20,20,1,1',
        "NA,2016,1,2,U,20,20,1,1",
        " ",
    ]
    survey_b = [
        ',Unnamed: 0,"Mean_BMI",DHSID,"NOTE, LONG",Mean_BMI',
        f'0,0,19,{key(1)},"{"x," * 9000}",words',
    ]
    survey_b += [f"1,1,18,{key(53)},,1", f"2,2,,{key(53)},,1", ""]
    coords = [
        (-13.0, 21.0),
        (-12.0005, 20.0),
        (-11.0, -20.0),
        (-0.25, 1.0),
        (3, 3),
        (3, 3),
        (3, 3),
        (4, 3),
        (5, 3),
    ]
    lines = [
        ",".join(map(str, [*coord, *_make_vector(n, N_FEATURES + 1)]))
        for n, coord in enumerate(coords)
    ]
    bad = [
        lines[0][:50],
        lines[0] + ",1",
        " " + lines[0],
        "NaN" + lines[0][5:],
        "1e999" + lines[0][5:],
        lines[0][5:],
    ]
    bad += ["1-2" + lines[0][5:], "." + lines[0][5:], "0x1p3" + lines[0][5:], ""]
    feature_header = "Lat,Lon" + ", " * (N_FEATURES + 1)
    return [
        ("surveys/a.csv", day(2), "\n".join(survey_a)),
        ("surveys/b.csv", day(2), "\r\n".join(survey_b)),
        ("surveys/c.csv", day(1), f"DHSID,Mean_BMI\n{key(1)},33\n{key(3)},34\n"),
        ("surveys/no key.csv", day(3), "dhsid,Mean_BMI\nXA,20\n"),
        ("surveys/header only.csv", day(3), header),
        ("surveys/empty.csv", day(3), ""),
        ("other/surveys/a.csv", day(9), f"DHSID\n{key(54)}\n"),
        (
            "features/export 1.csv",
            day(4),
            "\n".join([feature_header, *lines[:2:-1], *bad]),
        ),
        (
            "features/export 2.csv",
            day(4),
            "\r\n".join([feature_header, *lines[:3], ""]),
        ),
    ]


def _make_tile_file_rows() -> list[tuple]:
    def make_path(suffix: str | int, folder: str = "XA2016_2016/") -> str:
        return f"{folder}XA2016_2016_{suffix}.tfrecord"

    def flip_bit(content: bytes, offset: int) -> bytes:
        return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]

    constant_band = np.full(225, 0.25)
    unpacked_feature = field(2, b"\x0d" + np.float32(22.5).tobytes())
    contents = {
        0: tile(key(0)),
        1: tile(key(1), 1) + tile(key(1), 2) + tile(key(1), 3, RED=None),
        3: tile(key(3), RED=constant_band, GREEN=constant_band, BLUE=constant_band),
        4: tile(
            key(4),
            4,
            Mean_BMI=[NAN],
            NIR=constant_band,
            COUNT=field(3, field(1, b"\x01")),
        ),
        7: tile(key(7), GREEN=constant_band[1:]),
        8: tile(key(8), BLUE=[*constant_band[1:], NAN]),
        9: tile(key(9), BLUE=[*constant_band[1:], -INF]),
        10: tile(key(10), RED=[]),
        11: tile(key(11), Median_BMI=None) + tile(key(11), 11),
        12: tile(key(12), Mean_BMI=[1.0, 2.0]),
        13: tile(key(13), DHSID=[b"\xff\xfe"]),
        14: tile(key(14), Mean_BMI=[b"text"]),
        15: tile(key(15), 15) + tile(key(15))[:-1],
        16: flip_bit(tile(key(16)), 100) + tile(key(16)),
        17: flip_bit(tile(key(17)), 9),
        18: b"",
        19: b'{"not": "a tile, but long enough to be read as one"}',
        20: record(b"\x0a\xff\x01 cut") + record(b""),
        21: tile("XB199900000001", 21),
        22: tile(key(22), 22, Mean_BMI=unpacked_feature),
        23: tile(
            key(23), RED=[*constant_band[1:], 3e38], GREEN=[-3e38, *constant_band[1:]]
        ),
        123456789: tile(key(1), 24),
    }
    return [
        *[(make_path(number), day(5), content) for number, content in contents.items()],
        (make_path("retry_0"), day(4), tile(key(0), 30)),
        (make_path("retry_4"), day(5), tile(key(4), 31)),
        (make_path("retry_3"), day(6), tile(key(3), RED=None)),
        (make_path("0 (1)"), day(6), tile(key(0), 32)),
        (make_path(30, "XB2004_2004/"), day(5), tile(key(30), 33)),
        (make_path(31, "XB2010_2010/"), day(5), tile(key(31), 34)),
        (make_path(32, ""), day(5), tile(key(32), 35)),
        (make_path(33, "deep/XA2016_2016/"), day(5), tile(key(33), 36)),
        ("XA2016_2016/Ø", day(5), tile(key(34), 37)),
    ]


def _make_image_file_rows() -> list[tuple]:
    pixels = make_random_image(1, 2, 4).tobytes()
    valid_npy = npy(make_random_image(0))
    edge_cases = [
        npy(np.asfortranarray(make_random_image(1, 7, 12))),
        npy(make_random_image(2, 1, 1)),
        npy(make_random_image(3, 5, 3)),
        npy(make_random_image(4, 2, 61)),
        npy(make_random_image(5, 97, 64)),
        npy(np.full((15, 15, 3), 200, np.uint8)),
        npy_with_header(
            '{"shape": (2,4,3,), "descr": "|u1", "fortran_order": False}'.ljust(360),
            pixels + b"more",
        ),
        npy(make_random_image(6)[:, :, 0]),
        npy(make_random_image(7).astype(np.float32)),
        npy(make_random_image(8).astype(np.int8)),
        npy(np.zeros((4, 4, 4), np.uint8)),
        npy(np.zeros((1, 4, 4, 3), np.uint8)),
        npy(np.zeros((0, 4, 3), np.uint8)),
        npy_with_header(
            "{'descr': '|u1', 'fortran_order': False, 'shape': (70000, 70000, 3), }\n",
            pixels,
        ),
        valid_npy[:-1],
        valid_npy[:40],
        valid_npy[:9],
        b"\xff" * 200,
        b"",
    ]
    files = [
        (f"{key(n)}.npy", npy(make_random_image(n) // 2 + 3 * n)) for n in range(40)
    ]
    files += [
        (f"{key(20 + n)}.{n}.npy", content) for n, content in enumerate(edge_cases)
    ]
    names = [
        f"{key(1)}.npy.tmp",
        f"{key(1)}.NPY",
        f"{key(1)} (1).npy",
        f"{key(777)}.npy",
        ".npy",
        "ØE201500000303.npy",
    ]
    files += [(name, valid_npy) for name in names]
    return [
        (name, day(1) + timedelta(days=i), content)
        for i, (name, content) in enumerate(files)
    ]


def _make_image_embedding_rows() -> list[tuple]:
    valid = _make_vector(7, EMBEDDING_WIDTH)
    edge_cases = [
        None,
        [],
        valid[1:],
        [NAN, *valid[1:]],
        [None, *valid[1:]],
        [INF, *valid[1:]],
        valid,
    ]
    rows = [(f"{key(n)}.npy", _make_vector(n, EMBEDDING_WIDTH)) for n in range(40)]
    rows += [(f"{key(20)}.{n}.npy", vector) for n, vector in enumerate(edge_cases)]
    return rows + [
        (name, valid)
        for name in (
            "ZZ200000000001.npy",
            "xa201600000001.npy",
            "ØE201500000303.npy",
            "X",
        )
    ]


def _make_attention_map_rows() -> list[tuple]:
    def make_weights(seed: int, n_tokens: int = 5) -> list[float]:
        return (
            np.random.default_rng(seed)
            .dirichlet(np.ones(n_tokens), n_tokens)
            .reshape(-1)
            .tolist()
        )

    def make_rows(
        file_name: str, weights_by_head: dict[tuple[int, int], list]
    ) -> list[tuple]:
        return [
            (file_name, layer, head, weights)
            for (layer, head), weights in weights_by_head.items()
        ]

    valid = {
        (layer, head): make_weights(2 * layer + head)
        for layer in range(3)
        for head in range(2)
    }
    invalid = [
        make_weights(0)[1:],
        make_weights(0, 10),
        [NAN, *make_weights(0)[1:]],
        [-0.1, *make_weights(0)[1:]],
        [],
        [None] * 25,
    ]
    return [
        *make_rows(f"{key(0)}.npy", valid) * 3,
        *make_rows(
            f"{key(1)}.npy",
            {
                (7, 1): make_weights(1, 10),
                (2, 0): make_weights(2, 10),
                (2, 5): make_weights(3, 10),
            },
        ),
        (f"{key(1)}.npy", 2, 5, make_weights(3, 10)),
        *make_rows(f"{key(2)}.npy", valid),
        *make_rows(f"{key(3)}.npy", {(0, 0): make_weights(4, 2)}),
        *make_rows(f"{key(4)}.npy", {(0, 0): np.eye(5).reshape(-1).tolist()}),
        *make_rows(f"{key(5)}.npy", {(0, 0): [1.0]}),
        *make_rows(f"{key(6)}.npy", valid),
        *make_rows(f"{key(7)}.npy", {(0, 0): make_weights(5, 4)}),
        *make_rows(f"{key(8)}.npy", {**valid, (0, 0): [0.0] * 25}),
        *[
            row
            for n, weights in enumerate(invalid)
            for row in make_rows(f"{key(10 + n)}.npy", {**valid, (1, 1): weights})
        ],
        *make_rows(f"{key(16)}.npy", {**valid, (3, 0): make_weights(6, 10)}),
        *[
            row
            for n in (0, 1, 3, 4, 7)
            for row in make_rows(f"{key(20 + n)}.{n}.npy", valid)
        ],
        *make_rows("unknown.npy", valid),
    ]


def _make_pixel_gradient_rows() -> list[tuple]:
    pixels = [
        (-0.5, 0.25, 0.125),
        (NAN, None, -0.25),
        (NAN, NAN, None),
        (0.0, -0.0, None),
        (-INF, 1.0, NAN),
    ]
    return [
        ("a.npy", channel, 0, x, grad)
        for x, pixel in enumerate(pixels)
        for channel, grad in enumerate(pixel)
    ] * 2


def _make_run_prediction_rows() -> list[tuple]:
    def make_outputs(*predictions: int) -> list[tuple]:
        return [
            (i % 3, None, [float(c == prediction) for c in range(3)])
            for i, prediction in enumerate(predictions)
        ]

    invalid = [
        (3, None, [0.0] * 3),
        (-1, None, [0.0] * 3),
        (None, None, [0.0] * 3),
        (2**40, None, [0.0] * 3),
    ]
    invalid += [
        (0, None, logits)
        for logits in (
            None,
            [],
            [1.0],
            [NAN, 0.0],
            [INF, 0.0],
            [-INF, 0.0],
            [None, 1.0],
        )
    ]
    evaluations = {
        ("vit-1", 0): make_outputs(0, 0, 0, 0, 1, 0) + invalid,
        ("vit-1", 1): make_outputs(0, 0, 0, 0, 0, 2),
        ("vit-1", 2): make_outputs(0, 1),
        ("vit-1", 4): make_outputs(0, 1, 2, 1, 1, 2)
        + [(1, None, [5000.0, 5000.0, -5000.0]), (2, None, [-0.0, 0.0, 0.0])],
        ("vit-1", 5): invalid,
        ("vit-2", 0): make_outputs(1, 2, 0),
        ("vit-2", 1): make_outputs(0, 1, 2) + [(4, None, [0.0, 0.0, 0.0, 1.0, 0.5])],
        ("lonely", 0): [(1, None, [0.0, 2.0])] * 3,
        ("reg-a-1", 0): [(None, 20.0 + n % 4, [19.5 + n]) for n in range(9)]
        + [(None, NAN, [1.0]), (None, 1.0, [INF])],
        ("reg-a-1", 1): [(None, 20.0 + n, [0.1]) for n in range(7)]
        + [(None, 1.0, [None]), (None, 1.0, [1.0, 2.0])],
        ("reg-a-1", 2): [(None, None, [1.0])],
        ("reg-2", 0): [(None, 22.9, [22.0])],
    }
    keys = [
        key(1),
        key(2),
        key(5),
        None,
        key(6),
        "ØE201500000303",
        key(3),
        key(999),
        key(4),
    ]
    rows = []
    for (run, eval_no), outputs in evaluations.items():
        for i, output in enumerate(outputs):
            scored_at = datetime(2024, 3, 10) + timedelta(
                minutes=20 * len(rows), microseconds=-(len(rows) % 2)
            )
            rows.append(
                (
                    1000 - len(rows),
                    run,
                    eval_no,
                    i // 4,
                    keys[i % len(keys)],
                    *output,
                    scored_at,
                )
            )
    return rows + rows[::3] + rows[-6:] * 4


def _make_train_step_rows() -> list[tuple]:
    losses = {
        0: NAN,
        1: 0.5,
        199: None,
        200: 1.5,
        201: INF,
        399: 2.5,
        401: 3.5,
        600: 0.25,
        601: 9.0,
        2**31 - 1: 1.0,
    }
    rows = [
        ("vit-1", 0, step, loss, None if step == 1 else step % 16, 16, day(1))
        for step, loss in losses.items()
    ]
    rows += [
        ("vit-1", 1, 200, 1.0, 0, 0, day(1)),
        ("reg-2", 0, 0, None, None, 16, day(1)),
    ]
    rows += [
        ("long", 0, step, step / 1e8, 3, 8, day(2))
        for step in range(0, 90_000_000, 6_000_100)
    ]
    return rows + rows[::2]


def _make_run_log_rows() -> list[tuple]:
    accuracy = "*** Accuracy on the Validation set:"
    matrix = "*** Confusion matrix:"
    loss = "*** Average batch loss on the Validation set:"
    classification_log = f"""{accuracy} 0
Epoch: 0, Step: 0
{accuracy} 0.5
*** Weighted accuracy on the Validation set: 0.99{matrix}
[[ 1.  7.]
 [ 3. 5.]]
Epoch: 0, Step: 200 resumed
 Epoch: 9, Step: 9
Epoch: 1234567890, Step: 9
{accuracy} nan
{matrix} [[1.5e+03 1.0e+00 0.0e+00] [0 0 0] [2 2 2]]
Epoch: 1, Step: 0
Epoch: 1, Step: 200
noise {accuracy} 0.1 {accuracy} see:\t7.5e-1\t
{matrix}
[[3. 1.]
 [1.
{accuracy} .75
{matrix}[[6 2][2 6]]{matrix}[[3 1][1 3]]{matrix}[[4]]{matrix}[[1 2 3]]{matrix}[[1 2][3 -4]]
{matrix}[[1 2][3 4.5]]{matrix}[[1 2][3 nan]]{matrix} none [[9 0][0 9]]{matrix}[[]]{matrix}[[5 0][0 0]]
{accuracy} 1e999
{accuracy} 0.8 0.9
{accuracy}
{matrix}
[[9. 0.]
 [0. 9."""
    regression_log = "\n".join(
        f"{loss} {value}"
        for value in ("inf", 7, 8, 7, "-1.5", "nan", "-1.5", "-2e0", 3)
    )
    return [
        ("results/vit/2024-01-01 10:00:00.txt", day(1), classification_log),
        (
            "results/vit/2024-01-01 09:00:00.txt.bak",
            day(2),
            classification_log.replace("\n", "\r\n"),
        ),
        ("results/dir.txt/run.log", day(1), classification_log),
        ("top.txt", day(1), f"{accuracy} -0.5"),
        ("results/cnn/nothing.txt", day(1), f"{accuracy} nan\n"),
        ("results/cnn/empty.txt", day(1), ""),
        ("results/cnn/regression.log", day(1), regression_log),
    ]


def write_edge_case_tables(output_dir: Path, weights_path: Path) -> None:
    """Write the edge-case tables using the schemas of the tables next to `weights_path`, and copy the model tables."""
    tables = {
        "survey_clusters": _make_survey_rows(),
        "location_features": _make_location_feature_rows(),
        "csv_files": _make_csv_file_rows(),
        "tile_files": _make_tile_file_rows(),
        "image_files": _make_image_file_rows(),
        "image_embeddings": _make_image_embedding_rows(),
        "attention_maps": _make_attention_map_rows(),
        "pixel_gradients": _make_pixel_gradient_rows(),
        "run_predictions": _make_run_prediction_rows(),
        "train_steps": _make_train_step_rows(),
        "run_logs": _make_run_log_rows(),
    }
    for name, rows in tables.items():
        schema = pq.ParquetDataset(weights_path.with_name(f"{name}.parquet")).schema
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    for model_path in (weights_path, weights_path.with_name("backbone_files.parquet")):
        pq.write_table(pq.read_table(model_path), output_dir / model_path.name)
