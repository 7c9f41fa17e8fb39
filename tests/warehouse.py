"""Builders for a small test warehouse of edge-case rows. All data is synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberloom.sources.tables import SCHEMAS

LARGE_ID_OFFSET = 2**62
STEMS = [
    "click",
    "dollarnumb",
    "emailaddr",
    "free",
    "httpaddr",
    "lunch",
    "meet",
    "offer",
    "poni",
]


def write_warehouse(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all warehouse tables as Parquet; those missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def with_ids(rows: list[tuple]) -> list[tuple]:
    """Prepend unique, shuffled, non-contiguous IDs that include negative and very large values."""
    ids = np.random.default_rng(1).permutation(len(rows)) * 2**40 - 2**42
    return [(int(row_id), *row) for row_id, row in zip(ids, rows)]


def _make_text_lines() -> list[tuple]:
    lines = [
        None,
        "",
        "\t",
        "\tvalue",
        "key\t",
        "key",
        "a\tb\tc",
        "\N{BYTE ORDER MARK}mark",
    ]
    lines += [
        "The_Old_Mill_(river)",
        "The_Old_Mill_(river)",
        "__ÅSA,åsa;ÅSA",
        "𐐀 Ａ 𐐨 ａ",
    ]
    lines += [
        "x\N{NO-BREAK SPACE}y",
        " well-known b2b. a|b",
        'say "hi" \\ [^] 42',
        "upright\vtab",
    ]
    return with_ids([(corpus, line) for corpus in ("titles", "feed") for line in lines])


def _make_link_lines() -> list[tuple]:
    lines = [
        None,
        "",
        " : ",
        "1: 2 2 3",
        "1: 2 2 3",
        "3\t3 +4",
        "004:5",
        "6:",
        "7 n/a",
        "8: 1.5",
    ]
    lines += [
        f"{LARGE_ID_OFFSET}: -9",
        f"9: {2**63}",
        f"{-(2**63)}: 10",
        "11: ١",
        "12: 1-2",
        "# 13: 1",
        "14: -",
    ]
    lines += [f"{page + 1}: {page}" for page in range(100, 130)]
    return with_ids([(line,) for line in lines])


def side_lists() -> list[tuple]:
    """Build rows for the stop word, delimiter, league and vocabulary lookup lists."""
    lookups = {
        "stop_words": ["the", "", "the", "OLD", "mill "],
        "delimiters": [" \t_,;", "()[]^\\"],
        "league": ["2", "2", "3", "04", "5 ", "-9", "6", "", "# reserves"],
        "vocabulary": [f"{index}\t{stem}" for index, stem in enumerate(STEMS, 1)],
    }
    return [
        (name, i, line)
        for name, lines in lookups.items()
        for i, line in enumerate(lines, 1)
    ]


def _make_mail_rows(rng: np.random.Generator) -> list[tuple]:
    spam = ["FREE", "offers", "$100", "<b>Click</b>", "http://x.example/1", "ponies"]
    ham = ["meeting", "lunch", "sam@mail.example", "ponies", "free", "na\tïve"]
    rows = []
    for i in range(90):
        body = " ".join(rng.choice(spam if i % 2 else ham, 5))
        rows.append(("test" if i % 5 == 0 else "train", i % 2, body))
    bodies = [
        None,
        "",
        "...",
        "<a\nhref>x</a> a@b@c @ x@ @y\r\nİ $$5 https://",
        "free " * 3000,
    ]
    return with_ids(
        rows + [(split, None, body) for split in ("train", "inbox") for body in bodies]
    )


def _make_cell_puts() -> list[tuple]:
    base_ts = datetime(2025, 3, 1, tzinfo=UTC)
    later_ts = base_ts + timedelta(microseconds=1)
    return [
        ("row1", "personal", "hero", "new", later_ts, 1),
        ("row1", "personal", "hero", "late", base_ts, 3),
        ("row1", "personal", "power", "same", base_ts, 1),
        ("row1", "personal", "power", "same", base_ts, 3),
        ("row1", "personal", "power", "same", base_ts, 3),
        ("row2", "personal", "hero", None, later_ts, 2),
        ("row2", "personal", "hero", "old", base_ts, 2),
        ("Row2", "personal", "hero", "𐐀", base_ts, 3),
        ("Row2", "personal", "hero", "Ａ", base_ts, 3),
        ("row3", "professional", "𐐀", " 7 ", base_ts, 1),
        ("row3", "professional", "Ａ", "", base_ts, 1),
        ("row3", "professional", "", "x", base_ts, 3),
        ("row4", "Personal", "hero", "x", base_ts, 3),
    ]


def _make_csv_lines(rng: np.random.Generator) -> list[tuple]:
    def sample_noise(scale: float) -> np.ndarray:
        return rng.normal(0, scale, 80)

    populations = rng.uniform(5, 12, 80)
    scores = rng.uniform(30, 100, (80, 2))
    houses = rng.uniform([800, 1], [4000, 5], (80, 2))
    chip_tests = rng.uniform(-1, 1, (80, 2))
    harvest_features = rng.uniform([0, 4, 200], [1, 9, 700], (80, 3))
    clinic_features = rng.normal(5, 1, (80, 8))
    labels = np.arange(80) % 2
    datasets = {
        "profit": [populations, 1.2 * populations - 4 + sample_noise(1)],
        "houses": [houses, houses @ [140, 9000] + sample_noise(20000)],
        "harvest": [
            harvest_features,
            harvest_features @ [9, 1, 0.05] + sample_noise(2),
        ],
        "exams": [scores, scores.sum(axis=1) + sample_noise(15) > 130],
        "chips": [chip_tests, np.hypot(*chip_tests.T) + sample_noise(0.1) < 0.75],
        "clinic_train": [clinic_features + 4 * labels[:, None], labels],
        "clinic_test": [clinic_features[::-1] + 4 * labels[:, None], labels],
        "cars": [rng.normal(0, 1, (80, 11)) + 50 * labels[:, None]],
    }
    rows = []
    for name, columns in datasets.items():
        lines = [
            ",".join(f"{value:.6g}" for value in row)
            for row in np.column_stack(columns)
        ]
        first, rest = lines[0].split(",", 1)
        invalid_fields = [
            "",
            "?",
            "NaN",
            "Infinity",
            "1e999",
            "0x1p3",
            "1d",
            '"1"',
            "\t1",
            "1 2",
            "١",
        ]
        lines += [
            f"{field},{rest}"
            for field in [f" +{first}e0 ".replace("+-", "-"), *invalid_fields]
        ]
        lines += [lines[0], f"{lines[0]},", rest, f"{lines[0].rsplit(',', 1)[0]},2"]
        if name == "cars":
            car_names = ['"Roadster, long"', '"The ""Zed"""', "plain", '""']
            lines = [f"{car_names[i % 4]},{line}" for i, line in enumerate(lines)]
        rows += [(name, line) for line in [*lines, None, "", "  "]]
    return with_ids(rows)


def _make_sample_points(rng: np.random.Generator) -> list[tuple]:
    level = rng.uniform(-50, 40, (150, 1))
    points_2d = rng.uniform(0, 1, (150, 2))
    is_anomaly = rng.uniform(size=150) < 0.15
    mixing_matrix = rng.normal(size=(11, 11))
    datasets = {
        "flow": (level, 0.01 * (level[:, 0] + 30) ** 2 + rng.normal(0, 1, 150)),
        "blobs": (
            rng.normal(0, 0.7, (150, 2)) + rng.choice([[2, 4], [5, 1]], 150),
            is_anomaly,
        ),
        "margins": (points_2d * 5, points_2d.sum(axis=1) + rng.normal(0, 0.1, 150) > 1),
        "swirls": (points_2d, np.hypot(*(points_2d - 0.5).T) < 0.35),
        "gauges": (
            rng.normal(0, 1, (150, 2)) * (1 + 4 * is_anomaly[:, None]) + 15,
            is_anomaly,
        ),
        "servers": (
            rng.normal(0, 1, (150, 11)) * (1 + is_anomaly[:, None]) @ mixing_matrix,
            is_anomaly,
        ),
    }
    splits = ["train", "train", "train", "val", "test"]
    rows = []
    for name, (features, targets) in datasets.items():
        valid_points = [
            (vector.tolist(), float(target))
            for vector, target in zip(features, targets)
        ]
        complete, truncated = valid_points[0][0], valid_points[0][0][1:]
        invalid_vectors = [
            None,
            truncated,
            [*complete, 1.0],
            *([*truncated, x] for x in (None, math.nan, -math.inf)),
        ]
        edge_cases = [(vector, 1.0) for vector in invalid_vectors] + [
            (complete, y) for y in (None, math.nan, 2.0)
        ]
        rows += [(name, splits[i % 5], *point) for i, point in enumerate(valid_points)]
        rows += [
            (name, split, *point)
            for split in splits[2:]
            for point in [valid_points[0], *edge_cases]
        ]
    return with_ids(rows)


def _make_image_rows(rng: np.random.Generator) -> list[tuple]:
    templates = rng.integers(0, 2, (10, 400)) * 200
    digits = [
        (templates[i % 10] + rng.integers(0, 56, 400), i % 10 + 1) for i in range(60)
    ]
    rows = [
        ("digits", 20, 20, [7, *pixels[1:].tolist()], digit) for pixels, digit in digits
    ]
    rows += [(*rows[0][:4], digit) for digit in (1, None, -1, 11)]
    rows += [
        ("faces", 32, 32, rng.integers(0, 256, 1024).tolist(), None) for _ in range(12)
    ]
    for height, width in (12, 9), (7, 7), (2, 3), (1, 1):
        rows.append(
            (
                "photos",
                height,
                width,
                rng.integers(0, 256, height * width * 3).tolist(),
                None,
            )
        )
    rows += [("photos", 5, 5, [9] * 75, None), ("photos", 0, 4, [], None)]
    rows += [("photos", 2**31 - 1, 2**31 - 1, [1, 2, 3], None)]
    for album, side, num_values in (
        ("digits", 20, 400),
        ("faces", 32, 1024),
        ("photos", 2, 12),
    ):
        invalid_pixels = [
            None,
            [1] * (num_values - 1),
            [-1] * (num_values - 1) + [None],
        ]
        rows += [(album, side, side, pixels, 3) for pixels in invalid_pixels]
    return with_ids(rows)


def make_model_weights() -> list[tuple]:
    """Generate random weight rows matching the names and shapes of the stored models."""
    rng = np.random.default_rng(2)
    shapes = {
        "hidden": (25, 401),
        "output": (10, 26),
        "digit_classes": (10, 401),
        "spam": (1, len(STEMS) + 1),
        "houses": (1, 3),
        "exams": (1, 3),
        "chips": (1, 28),
        "support": (5, 3),
        "support_bias": (1, 1),
    }
    matrices = {name: (rng.normal(0, 0.3, shape), 0) for name, shape in shapes.items()}
    matrices["palette"] = np.repeat(rng.integers(0, 256, (8, 3)), 2, axis=0), 1
    return [
        (name, i + 1, j + column_offset, float(weight))
        for name, (matrix, column_offset) in matrices.items()
        for (i, j), weight in np.ndenumerate(matrix)
    ]


def _with_invalid_vectors(vectors: np.ndarray) -> list:
    truncated = vectors[0, 1:].tolist()
    return [
        None,
        truncated,
        [*truncated, math.nan],
        [*truncated, None],
        *vectors.tolist(),
    ]


def _make_film_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    film_factors = rng.normal(0, 0.5, (26, 10))
    user_factors = rng.normal(0, 0.5, (50, 10))
    user_factors[3] = 0
    titles = [None, "  Padded ", "Twin", "Twin", "Two\nlines\\n", "\tTabbed\t", ""]
    ratings = []
    for user in range(60):
        for film in rng.choice(np.arange(1, 33), 20, replace=False).tolist():
            raw_rating = 3 + 1.5 * (-1) ** (user + film) + rng.normal(0, 0.5)
            ratings.append(
                (
                    user + LARGE_ID_OFFSET,
                    film,
                    float(np.clip(round(raw_rating), 1, 5)),
                    user % 10 == 0,
                )
            )
    invalid_ratings = enumerate([None, 0.0, 6.0, math.nan])
    return {
        "films": [
            (i, titles[i % 7], vector)
            for i, vector in enumerate(_with_invalid_vectors(film_factors))
        ],
        "viewers": [
            (i + LARGE_ID_OFFSET, vector)
            for i, vector in enumerate(_with_invalid_vectors(user_factors))
        ],
        "film_ratings": ratings
        + ratings[:30]
        + [(user, 7, rating, True) for user, rating in invalid_ratings],
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build the edge-case rows for every table, keyed by table name."""
    rng = np.random.default_rng(0)
    texts = [
        None,
        "",
        " ,;|",
        "The cat|the CAT's\r\nhat",
        "The cat|the CAT's\r\nhat",
        "Ünï 𐐀 Ａ",
    ]
    vectors = _with_invalid_vectors(rng.normal(size=(30, 64)))
    return {
        "text_lines": _make_text_lines(),
        "link_lines": _make_link_lines(),
        "side_lists": side_lists(),
        "mail_messages": _make_mail_rows(rng),
        "cell_puts": _make_cell_puts(),
        "csv_lines": _make_csv_lines(rng),
        "sample_points": _make_sample_points(rng),
        "pictures": _make_image_rows(rng),
        "model_weights": make_model_weights(),
        "documents": with_ids([(text,) for text in texts]),
        "embeddings": with_ids(
            [(vector, [None, -3, 0, 8][i % 4]) for i, vector in enumerate(vectors)]
        ),
        "customer": [
            (LARGE_ID_OFFSET, "Kim", -4, ""),
            (2, None, None, None),
            (-3, " a ", None, "AUTO"),
        ],
        **_make_film_tables(rng),
    }
