"""Small synthetic game datasets that cover edge cases."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DIM = 64
START = datetime(2025, 3, 20, tzinfo=timezone.utc)
VECTOR = pa.list_(pa.float32())
TIME = pa.timestamp("us", "UTC")

EDGE_CASE_IDS = [
    *"12.0 12.7 -12.7 +12 0012 1.2e1 -0.5 .5 5. 1e-400 0e999 1e19 9007199254740993".split(),
    *"9223372036854775807.9 9223372036854775808 -9223372036854775808".split(),
    *[
        "1e" + "9" * 20,
        "0." + "0" * 42 + "123e45",
        "11." + "9" * 44,
        " 12 ",
        "\t12",
        "x" * 40,
    ],
    *r'guest 岚-7 😀 ～ "quoted a"b" back\slash\ #7 null \N ١٢ 1e -'.split(),
]
EDGE_CASE_NUMBERS = [
    *r'NaN -inf Infinity 1e39 \N null 1f 1d 0x1p3 1e . 1.2.3 +-1 e5 "1" ١'.split(),
    *"+1E-3 1e-60 3.4028235e38 3.4028236e38 0.10000000149011611938".split(),
    *["", " ", "1 2", "\t1", " .5", "5. "],
]
SHARDS = [
    "part-00000",
    "late-part-1.csv",
    "part-a b+c%20=d.csv",
    "part-[x]*",
    "part-～",
    "part-\U0001f600",
    "part-00000._COPYING_",
    "part-2025-03-01T10:00.csv",
    "part-00009.csv.gz",
]
NON_SHARD_FILES = [
    "_SUCCESS",
    "_part-1.tmp",
    "_part-a=b",
    ".part-00000.crc",
    "PART-1.bak",
    "preview.csv",
]


def write_edge_case_dataset(output_dir: Path) -> Path:
    """Write tables with ties, duplicates, extreme values and a hot key or vector in 1/3 of rows."""
    rng = np.random.default_rng(7)
    anchors = rng.integers(-2, 3, (12, DIM)) / 8

    def generate_vectors(count):
        """Perturb a few anchor components by multiples of 1/8, so that distances often tie."""
        offsets = rng.integers(-2, 3, (count, DIM)) * (rng.random((count, DIM)) < 0.1)
        matrix = anchors[rng.integers(len(anchors), size=count)] + offsets / 8
        matrix[::3] = 0.0
        matrix[3], matrix[4], matrix[5] = -0.0, 2 * matrix[1], matrix[2] * 2.0**-100
        return matrix.tolist()

    def sample_skewed(values, count):
        samples = [values[i] for i in rng.integers(len(values), size=count)]
        samples[::3] = [values[1]] * len(samples[::3])
        return samples

    def inject_edge_cases(values, *edge_cases):
        return [
            edge_cases[rng.integers(len(edge_cases))] if rng.random() < 0.12 else x
            for x in values
        ]

    def generate_timestamps(count):
        return [
            START + timedelta(minutes=150 * int(n))
            for n in rng.integers(30, size=count)
        ]

    non_finite = [[x] + [1.0] * (DIM - 1) for x in (None, np.nan, np.inf, -np.inf)]
    malformed = [*non_finite, None, [], [1.0] * (DIM - 1), [1.0] * (DIM + 1)]
    roleids = [*range(-2, 178), 2**53 + 1, 2**63 - 1]
    clubids = [*range(-2, 358), 2**32 + 1, -(2**63)]
    shifted_anchors = (anchors + 1 / 16).tolist()
    centroids = [*shifted_anchors, shifted_anchors[0], [0.0] * DIM, [9.0] * DIM]
    realms = ["north", "south", "South", "south ", "", None, "far"]
    tables = {
        "start_centres": pa.table(
            {
                "cell": rng.permutation(len(centroids)) * 7 - 20,
                "centre": pa.array(centroids, VECTOR),
            }
        ),
        "embeddings": pa.table(
            {
                "vec_id": range(150),
                "embedding": pa.array(
                    inject_edge_cases(generate_vectors(150), *malformed), VECTOR
                ),
            }
        ),
    }

    for entity, key, ids in (
        ("player", "roleid", roleids),
        ("club", "clubid", clubids),
    ):
        pairs = list(zip(ids, generate_vectors(len(ids))))
        pairs += [pairs[1]] * 40 + list(zip(ids[10:30], generate_vectors(20)))
        pairs += [
            (None, pairs[2][1]),
            (9001, [2.0**40] * DIM),
            *zip([ids[7], 9002, 9003, None], non_finite),
        ]
        columns = {
            f"v{i}": pa.array([v[i] for _, v in pairs], pa.float32())
            for i in range(DIM)
        }
        tables[f"{entity}s"] = pa.table(
            {key: pa.array([i for i, _ in pairs], pa.int64()), **columns}
        )
        tables[f"{entity}_lines"] = _line_table(pairs, rng)

    profile_ids = [*clubids[5:], 9999]
    tables["club_profiles"] = pa.table(
        {
            "clubid": profile_ids,
            "club_code": [f"code-{i}" for i in profile_ids],
            "club_name": inject_edge_cases(
                [f"club {i}" for i in profile_ids], None, "", ' a,"b" ', "é" * 900
            ),
            "realm": sample_skewed(realms, len(profile_ids)),
            "free_seats": pa.array(
                inject_edge_cases(
                    sample_skewed([0, 1, 0, 2], len(profile_ids)), None, -1, 3
                ),
                pa.int32(),
            ),
        }
    )
    feeds = {
        "search_requests": {
            "request_id": rng.permutation(150),
            "roleid": inject_edge_cases(sample_skewed(roleids, 150), None, 7777),
            "realm": sample_skewed([*realms, "nowhere"], 150),
            "wanted": pa.array(
                inject_edge_cases(
                    sample_skewed([1, 10, 50, None], 150), 0, -1, 2000, 2**31 - 1
                ),
                pa.int32(),
            ),
            "embedding": pa.array(
                inject_edge_cases(generate_vectors(150), *malformed, [9.0] * DIM),
                VECTOR,
            ),
            "sent_at": pa.array(
                inject_edge_cases(generate_timestamps(150), None), TIME
            ),
            "received_at": pa.array(generate_timestamps(150), TIME),
        },
        "club_updates": {
            "update_id": rng.permutation(240),
            "clubid": sample_skewed([*clubids[:60], 8001, 8002, 8003], 240),
            "kind": inject_edge_cases(
                rng.choice(["put", "put", "delete"], 240).tolist(), None, "PUT", "touch"
            ),
            "embedding": pa.array(
                inject_edge_cases(generate_vectors(241)[1:], *malformed), VECTOR
            ),
            "changed_at": pa.array(generate_timestamps(240), TIME),
            "received_at": pa.array(generate_timestamps(240), TIME),
        },
        "club_visits": {
            "visit_id": range(1500),
            "roleid": inject_edge_cases(sample_skewed(roleids, 1500), None, 9002, 7777),
            "clubid": inject_edge_cases(
                sample_skewed(clubids, 1501)[1:], None, 9003, 9999
            ),
            "visited_at": pa.array(
                inject_edge_cases(generate_timestamps(1500), None), TIME
            ),
            "joined": inject_edge_cases((rng.random(1500) < 0.3).tolist(), None),
        },
    }
    for name, columns in feeds.items():
        feed = pa.table(columns)
        tables[name] = pa.concat_tables([feed, feed.take([*range(20), *[1] * 30])])
    return _write_tables(output_dir, tables)


def copy_with_empty_tables(
    output_dir: Path, source_dir: Path, *empty_tables: str
) -> Path:
    """Copy a dataset, leaving the named tables empty in the copy."""
    tables = {file.stem: pq.read_table(file) for file in source_dir.glob("*.parquet")}
    return _write_tables(
        output_dir,
        {**tables, **{name: tables[name].slice(0, 0) for name in empty_tables}},
    )


def _line_table(pairs, rng) -> pa.Table:
    lines = [",".join(map(str, [key, *vector])) for key, vector in pairs]
    other_fields = lines[2].split(",", 2)[2]
    # Deliberately corrupted lines.
    lines += [f"{value},0.5,{other_fields}" for value in ["", "  ", *EDGE_CASE_IDS]]
    lines += [f"77,{value},{other_fields}" for value in EDGE_CASE_NUMBERS]
    lines += [f"78,{other_fields},{value}" for value in EDGE_CASE_NUMBERS]
    lines += [
        "",
        "   ",
        "\t",
        "12",
        lines[0] + ",",
        lines[1] * 50,
        lines[2].replace(",", "\t"),
    ]
    lines += [f"79,{other_fields},1 ", "," * DIM]
    files = {name: [] for name in SHARDS}
    for line in lines:
        files[SHARDS[max(rng.integers(-2, len(SHARDS)), 0)]].append(line)
    files |= {"part-blank": [""], **{name: lines[:2] for name in NON_SHARD_FILES}}
    records = [
        {
            "file_name": name,
            "line_no": n,
            "line": line,
            "landed_at": START - timedelta(hours=index),
        }
        for index, (name, content) in enumerate(files.items())
        for n, line in enumerate(content, 1)
    ]
    return pa.Table.from_pylist(records).take(rng.permutation(len(records)))


def _write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> Path:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir
