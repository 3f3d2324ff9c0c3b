"""Small test datasets. All records and corrupt lines are synthetic."""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import utc
from tierworks.schemas import (
    DEVICE,
    ERASURE_REQUESTS_SCHEMA,
    INGESTION_TIMES_SCHEMA,
    LANDING_DOCUMENTS_SCHEMA,
    LANDING_LINES_SCHEMA,
    SOURCES,
    SUBSCRIPTION,
    TEXT,
    TIME_FIELD,
    columns,
)

SCHEMAS = {
    "device_records": columns(DEVICE.declared, INGESTION_TIMES_SCHEMA),
    "subscription_records": columns(SUBSCRIPTION.declared, INGESTION_TIMES_SCHEMA),
    "device_lines": LANDING_LINES_SCHEMA,
    "subscription_lines": LANDING_LINES_SCHEMA,
    "device_arrays": LANDING_DOCUMENTS_SCHEMA,
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "Active",
    "Active",
    "active",
    "Active ",
    "\u00e9",
    "e\u0301",
    "\uffee",
    "\U0001f600",
]
EDGE_CASE_STRINGS += ['say "hi"\\', "two\nlines", "[1, 2]", "1.50", "x" * 3000]

DAY_MS = 86_400_000
EDGE_CASE_EPOCH_MILLIS = [
    None,
    0,
    -500,
    -1000,
    1_709_000_000,
    4_102_444_799_000,
    1_540_090_799_000,
    2**63 - 1,
    -(2**63),
]
EDGE_CASE_EPOCH_MILLIS += [
    -62_135_596_800_999,
    -62_135_596_801_000,
    253_402_300_799_999,
    253_402_300_800_000,
    -12_219_724_800_000,
]

EDGE_CASE_LINES = [
    *[
        "",
        "  ",
        "\t",
        " \r",
        "\u00a0",
        "{}",
        " {} \r",
        "null",
        "42",
        '"text"',
        "[]",
        '[{"id":1}]',
        "{broken",
    ],
    *[
        '{"id":1} junk',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]}',
        '{"id":1}],"items":[{"id":2}',
    ],
    *[
        "{'id':1}",
        '{"id":1,}',
        '{"uid":NaN}',
        '{"id":01}',
        '{"uid":"a\tb"}',
        '{"uid":"\\q"}',
        '{"id":\r5}',
    ],
    *[
        '{"id":"1"}',
        '{"id":""}',
        '{"id":1.0}',
        '{"id":1e3}',
        '{"id":true}',
        '{"id":[1]}',
        '{"user_id":{"a":1}}',
    ],
    *[
        '{"id":9223372036854775807}',
        '{"id":9223372036854775808}',
        '{"id":-9223372036854775808}',
    ],
    *[
        '{"version":"x","user_id":7}',
        '{"ID":"x","Uid":5}',
        '{"\\u0069d":3,"uid":"\\u00e9"}',
        '{"":1,"a.b/c":2}',
    ],
    *[
        '{"uid":300}',
        '{"uid":true}',
        '{"uid":2.5}',
        '{"uid":[1,"a"]}',
        '{"uid":{"id":"x"}}',
        '{"uid":null}',
    ],
    *[
        '{"carrier":7,"Carrier":"x","battery_pct":"9","rooted":"true","storage_gb":64.0}',
        '{"file_name":"x"}',
    ],
    *[
        '{"carrier":null,"battery_pct":1e2,"rooted":1,"storage_gb":"64"}',
        '{"storage_gb":99999999999999999999}',
    ],
    *[
        '{"carrier":"Z","battery_pct":7,"rooted":false,"storage_gb":-3}',
        '{"carrier":{"a":[1]},"battery_pct":0.1}',
    ],
    *[
        '{"always_null":null,"whole":1.0,"digits":"12","box":{},"tags":[],"huge":123456789012345678901234567890}'
    ],
    *['{"_corrupt_record":"x","items":[1],"mixed":true}', '{"mixed":1}'],
]
EDGE_CASE_LINES += [
    '{"user_id" : "7',
    '{"user_id":7000,',
    '{"user_id":07}',
    '{"user_id":1}{"user_id":-3}',
]
EDGE_CASE_JSON_TIMESTAMPS = [
    '"12"',
    '"-12"',
    '"007"',
    '"+12"',
    '" 12"',
    '"12\\n"',
    '""',
    '"9223372036854775808"',
    "1.5",
    "true",
]
EDGE_CASE_JSON_TIMESTAMPS += [
    "9223372036854775808",
    "[1]",
    '"2024-02-29"',
    '"2023-02-29"',
    '"2024-02-30"',
    '"0000-01-01"',
]
EDGE_CASE_JSON_TIMESTAMPS += [
    '"0001-01-01"',
    '"1582-10-10"',
    '"9999-12-31T23:59:59Z"',
    '"2024-03-01T24:00:00Z"',
    '"2024-3-1"',
]
EDGE_CASE_JSON_TIMESTAMPS += [
    '"2024-03-01T10:00:60Z"',
    '"2024-03-01T10:00:00.5Z"',
    '"2024-03-01 "',
    '"2024-03-01T10:20:30"',
]
EDGE_CASE_LINES += [
    f'{{"user_id":7,"{TIME_FIELD}":{timestamp}}}'
    for timestamp in EDGE_CASE_JSON_TIMESTAMPS
]

FILE_NAMES = [
    "plain.json",
    "_hidden.json",
    ".json",
    "a b+c%20:[x]*.json",
    "\u00e9/\u5c9a=1.json",
]
FILE_NAMES += ["x.json.tmp", "Y.JSON", "z.json.gz"]

EDGE_CASE_DOCUMENTS = [
    "",
    " \n",
    "[]",
    " [\n] ",
    "{}",
    "null",
    "7",
    '[{"id":1},{"id":2}',
    '[{"id":1}] x',
    '[{"id":1},]',
]
EDGE_CASE_DOCUMENTS += [
    '{"id":1}\n{"id":2}',
    '{"id":1},{"id":2}',
    '[{"id":1}],[{"id":2}]',
    '[{"uid":"],[\\""},{"id":2}]',
]
EDGE_CASE_DOCUMENTS += [
    '[null,5,"{\\"id\\":1}",[{"id":2}],{"id":"3"},{"id":4,"model":12},{},""]'
]
EDGE_CASE_DOCUMENTS += ['[null,{"id":1,"deep":' + "[" * 30 + "]" * 30 + '},{"id":2}]']


def write_dataset(output_dir, **tables):
    """Write all six tables as Parquet from lists of dicts. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_dataset(output_dir, seed=1):
    """Write a dataset with nulls, ties, duplicates, invalid timestamps and malformed JSON.

    The keys are skewed: one ``user_id`` and one ``uid`` each account for about a third of the rows.
    """
    rng = random.Random(seed)
    tables = {}
    for source in SOURCES:
        tables[f"{source.name}_records"] = silver_rows = _generate_silver_rows(
            rng, source
        )
        tables[f"{source.name}_lines"] = _generate_landing_rows(
            rng, source, silver_rows
        )
    exports = [
        json.dumps([_generate_record(rng, DEVICE) for _ in range(4)], indent=indent)
        for indent in (None, 2)
    ]
    names = FILE_NAMES + [f"export-{i}.json" for i in range(len(EDGE_CASE_DOCUMENTS))]
    texts = [exports[i % 2] for i in range(len(FILE_NAMES))] + EDGE_CASE_DOCUMENTS
    tables["device_arrays"] = [
        {"file_name": name, "arrived_at": utc(2024, 3, 2), "raw_text": text}
        for name, text in zip(names, texts, strict=True)
    ]
    tables["erasure_requests"] = [
        {"request_id": request_id, "user_id": user_id, "requested_at": utc(2024, 3, 1)}
        for request_id, user_id in enumerate([7, 7, None, -3, 30, 10**12])
    ]
    return write_dataset(output_dir, **tables)


def _generate_record(rng, source):
    record = {
        field.name: rng.choice(
            EDGE_CASE_STRINGS if field.dataType == TEXT else [None, -1, 2, 10, 2**40]
        )
        for field in source.declared
    }
    typical_time_ms = 1_703_000_000_000 + rng.randrange(80) * DAY_MS
    user_id_offset = 0 if source is DEVICE else 20
    record["user_id"] = rng.choices(
        [7, None, rng.randrange(user_id_offset, user_id_offset + 90) - 5], [4, 1, 7]
    )[0]
    record["uid"] = rng.choices(["hot", record["uid"], f"u{rng.randrange(40)}"])[0]
    record[TIME_FIELD] = rng.choices(
        [typical_time_ms, 1_704_100_000_000, rng.choice(EDGE_CASE_EPOCH_MILLIS)],
        [3, 2, 1],
    )[0]
    if source is DEVICE:
        serials = [
            None,
            "",
            "UNKNOWN",
            "00000000000000",
            "unknown",
            f"s{rng.randrange(900)}",
        ]
        record["serial_number"] = rng.choices(serials, [1, 1, 1, 1, 1, 15])[0]
    else:
        record["plan"] = rng.choices(
            [None, "Basic", "\U0001f600", "\uffee"], [2, 6, 1, 1]
        )[0]
        record["status"] = rng.choices([None, "Active", "active"], [2, 6, 1])[0]
    return record


def _generate_silver_rows(rng, source):
    rows = []
    lags = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(hours=9, microseconds=7),
    ]
    for _ in range(400):
        ingested_at = utc(2024, 2, 23) + timedelta(
            days=rng.choice([-70, -25, -24, -23, -3, -1, 0, 2, 5])
        )
        lag = rng.choices(lags, [50, 1, 9])[0]
        row = _generate_record(rng, source) | {
            "bronze_ingestion_time": ingested_at,
            "silver_ingestion_time": ingested_at + lag,
        }
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rows


def _generate_landing_rows(rng, source, silver_rows):
    def generate_lines():
        redelivered = [
            {name: row[name] for name in source.fields}
            for row in rng.sample(silver_rows, 3)
        ]
        new_records = [_generate_record(rng, source) for _ in range(12)]
        return [
            json.dumps(record, ensure_ascii=rng.random() < 0.5)
            for record in redelivered + new_records + new_records[:2]
        ]

    files = {name: generate_lines() for name in FILE_NAMES}
    base_lines = files["plain.json"]
    files |= {
        "odd.json": EDGE_CASE_LINES,
        "odd-again.json": EDGE_CASE_LINES,
        "blank.json": ["", " "],
        "copy.json": base_lines,
    }
    files |= {
        "another-copy.json": base_lines,
        "start.json": base_lines[:-1],
        "reversed.json": base_lines[::-1],
    }
    files |= {"copy.json.tmp": base_lines, "slow.json": generate_lines()}
    rows = []
    for file_index, (name, lines) in enumerate(files.items()):
        for line_no, line in enumerate(lines, start=1):
            day = 2 + (line_no if name == "slow.json" else file_index) % 4
            rows.append(
                {
                    "file_name": name,
                    "line_no": line_no,
                    "arrived_at": utc(2024, 3, day),
                    "raw_line": line,
                }
            )
    return rows
