"""The SQL parsers of uploads and requests against plain Python, on damaged texts that are made up for the test."""

import json
import math
import random
import re

from voxtriage.sources.requests import parse_requests
from voxtriage.sources.uploads import (
    MISSING_TOKENS,
    deduplicate_and_chunk_uploads,
    infer_column_types,
    parse_uploads,
)
from voxtriage.study import DEFAULT_MODEL, MODEL_NAMES

FEATURES = ["a", "b"]


def _reference_parse_request(body: str) -> tuple | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        request = json.loads(body, parse_int=float, parse_constant=reject_constant)
    except ValueError:
        return None
    features = request.get("features") if isinstance(request, dict) else None
    if not isinstance(features, dict) or not all(
        type(x) is float and math.isfinite(x) for x in features.values()
    ):
        return None
    model = request.get("model", DEFAULT_MODEL)
    return model if model in MODEL_NAMES else None, [
        features.get(name) for name in FEATURES
    ]


def _random_body(rng: random.Random) -> str:
    numbers = [
        "1",
        "-0.25",
        "2E+3",
        "1e-400",
        "123456789012345678901234567890",
        "0.1234567890123456789",
    ]
    invalid_values = [
        "null",
        "true",
        '"1"',
        '""',
        '"NaN"',
        "NaN",
        "1e999",
        "01",
        "[1]",
        '{"a": 1, "a": "}"}',
        '"\\""',
        "'1'",
    ]

    def format_object(pairs: list[tuple[str, str]]) -> str:
        return (
            "{"
            + rng.choice([",", " ,\n"]).join(
                f'"{key}": {value}' for key, value in pairs
            )
            + "}"
        )

    def generate_features() -> str:
        keys = rng.choices(["a", "b", "\\u0061", "A", "'a", "c"], k=rng.randrange(5))
        text = format_object(
            [
                (key, rng.choice(numbers if rng.random() < 0.85 else invalid_values))
                for key in keys
            ]
        )
        return rng.choices(
            [text, json.dumps(text), rng.choice(invalid_values)], [10, 1, 1]
        )[0]

    generators = {
        "features": generate_features,
        "model": lambda: rng.choice(
            [
                '"random_forest"',
                '"random_fores\\u0074"',
                '"svm"',
                rng.choice(invalid_values),
            ]
        ),
        "misfit": lambda: rng.choice(invalid_values),
    }
    body = format_object(
        [
            (key, generators[key]())
            for key in rng.choices(list(generators), [4, 2, 1], k=rng.randrange(1, 5))
        ]
    )
    pos = rng.randrange(len(body))
    mutations = [
        body[:pos],
        body[:pos] + body[pos + 1 :],
        f"[{body}]",
        body + rng.choice([" ", "}", "]", ",1]", "x"]),
    ]
    return body if rng.random() < 0.7 else rng.choice(mutations)


def test_parse_requests_matches_strict_json_parser(spark):
    rng = random.Random(0)
    bodies = list({_random_body(rng) for _ in range(20_000)})
    parsed = parse_requests(
        spark.createDataFrame(zip(bodies), "body string"), FEATURES
    ).rows.collect()
    assert len(parsed) == len(bodies)
    for row in parsed:
        actual = (
            (row.model if row.model in MODEL_NAMES else None, row["values"])
            if row.well_formed
            else None
        )
        assert actual == _reference_parse_request(row.body), row.body
    assert 0.2 < sum(row.well_formed for row in parsed) / len(parsed) < 0.8


def _reference_parse_line(header: list[str], line: str) -> tuple:
    fields = [field.strip(" ") for field in line.split(",")]
    if len(fields) != len(header):
        return ("bad_width",)
    try:
        numbers = [
            (
                None
                if field in MISSING_TOKENS
                else float(re.sub("[^-+.0-9eE]", "?", field))
            )
            for field in fields
        ]
    except ValueError:
        return ("bad_number",)
    if math.inf in numbers or -math.inf in numbers:
        return ("bad_number",)
    patient_id = fields[header.index("id")] if "id" in header else ""
    if not patient_id.lstrip("+-").isdigit() or not -(2**63) <= int(patient_id) < 2**63:
        return ("no_id",)
    values_by_column = dict(reversed(list(zip(header, numbers))))
    _, diagnosis, *values = [
        values_by_column.pop(name, None) for name in ["id", "class", *FEATURES]
    ]
    return (
        "ok",
        int(patient_id),
        diagnosis,
        numbers.count(None),
        values,
        values_by_column,
    )


def _random_upload(rng: random.Random) -> str:
    valid_values = [
        "1",
        "-7",
        "+3",
        " 12 ",
        "007",
        "1.",
        ".5",
        "1e3",
        "-2.5E-3",
        str(2**63 - 1),
        " NA ",
        *MISSING_TOKENS,
    ]
    invalid_values = [".", "e5", "1e", "--1", "1 2", "\t1", "1\r", "1f", "0x10", "1_0"]
    invalid_values += ["Infinity", "-NaN", "na", "1e400", "１", "1\x85"]
    header = rng.sample(
        ["id", " id", "id", "class", "a", "a ", "b", "B", ""], rng.randrange(1, 7)
    )
    lines = [
        [
            rng.choice(valid_values if rng.random() < 0.93 else invalid_values)
            for _ in range(len(header) + (rng.random() < 0.1))
        ]
        for _ in range(rng.randrange(8))
    ]
    return "".join(
        ",".join(line) + rng.choice(["\n", "\r\n", "\n\n"]) for line in [header, *lines]
    )


def test_parse_uploads_matches_reference_line_parser(spark, monkeypatch):
    rng = random.Random(0)
    uploads = list(enumerate(_random_upload(rng) for _ in range(3000)))
    expected = {}
    for upload_id, content in uploads:
        header, *lines = [line for line in re.split("\r?\n", content) if line] or [""]
        for line_no, line in enumerate(lines, 1):
            expected[upload_id, line_no] = _reference_parse_line(
                [name.strip(" ") for name in header.split(",")], line
            )

    monkeypatch.setattr("voxtriage.sources.uploads.LINES_PER_PIECE", 3)
    chunks = deduplicate_and_chunk_uploads(
        spark.createDataFrame(uploads * 2, "upload_id long, content string")
    )
    actual = {}
    for row in parse_uploads(chunks, FEATURES).rows.collect():
        details = (
            (row.id, row["class"], row.n_missing, row["values"], row.other_columns)
            if row.status == "ok"
            else ()
        )
        actual[row.upload_id, row.line_no] = (row.status, *details)
    assert actual == expected


def test_large_upload_is_not_truncated(spark):
    uploads = spark.range(1).selectExpr(
        "id as upload_id", r"concat('id,a', repeat('\n7,0.5', 200000)) as content"
    )
    chunks = deduplicate_and_chunk_uploads(uploads)
    assert chunks.count() == 200
    assert parse_uploads(chunks, FEATURES).rows.selectExpr(
        "max(line_no)", "sum(values[0])"
    ).first() == (200_000, 1e5)
    assert [row.n_lines for row in infer_column_types(chunks).collect()] == [
        200_000
    ] * 2


def test_long_lines_and_strings_are_not_truncated(spark):
    header = ",".join(["id", *["x"] * 50_000, "b"])
    line = ",".join(["1", *["0.5"] * 50_000, "9"])
    chunks = deduplicate_and_chunk_uploads(
        spark.createDataFrame(
            [(1, f"{header}\n{line}")], "upload_id long, content string"
        )
    )
    assert parse_uploads(chunks, FEATURES).rows.select("status", "values").first() == (
        "ok",
        [None, 9.0],
    )

    body = '{"note": %s, "features": {"b": "?", "b": 9}}' % json.dumps(
        'a "quoted" word ' * 50_000
    )
    parsed = parse_requests(spark.createDataFrame([(body,)], "body string"), FEATURES)
    assert parsed.rows.select("well_formed", "values").first() == (True, [None, 9.0])
