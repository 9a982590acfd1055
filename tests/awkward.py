"""Generate a small synthetic catalogue of edge-case values for tests.

Values are sampled from small pools, so key collisions, dangling references and ties are frequent. The
tables satisfy only their schema constraints: keys are non-null, and rows that share a key are exact duplicates.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmark.sources.schemas import TABLES

NAN, INFINITY = float("nan"), float("inf")
CUTOFF = datetime(2025, 6, 24, 4, tzinfo=UTC)

DATA_NAMES = [
    *(
        None,
        "",
        " ",
        "007",
        "7",
        "roads",
        "roads ",
        "Roads",
        "fields",
        "FIELDS ",
        "x=1%25+",
        "a/b",
        "ends_",
        "null",
    ),
    *(
        "__HIVE_DEFAULT_PARTITION__",
        "雾桥",
        "e\u0301",
        "\u00e9",
        "..",
        "*?[x]{y}",
        "line\nbreak",
    ),
    *("long" * 80, "nul\x00", "__OTHER__"),
]
FILENAMES = [
    None,
    "",
    "a.jpg",
    "a.png",
    "a",
    ".hidden",
    "a.b.c",
    "d.d/a",
    "_1_a.jpg",
    "😀.png",
    "\uffff",
    "d/",
    "3",
]
OBJECT_FILES = [
    "a.jpg",
    "b.JPG",
    "c.png",
    "d.mp4",
    "e.PcD",
    ".jpg",
    "f",
    "_g.txt",
    "",
    "h.jpg\n",
    "航 i.png",
    "j.jpeg",
]
LABELS = [
    None,
    "",
    " ",
    "car",
    "Car",
    " CAR ",
    "bus",
    "vehicle",
    "thing",
    "loop",
    "pool",
    "É",
    "é",
    "e\u0301",
    "new",
]
SPLIT_NAMES = [
    None,
    "",
    "train",
    "train",
    "val",
    "val",
    "valid",
    "test",
    "test",
    "Train",
    "undef",
]
USERNAMES = [None, "", "ada", "ADA", "bo", "cy", "😀", "\uffff"]
TEXTS = [
    None,
    "",
    "plain",
    'quote " and \\ and \n',
    "雾 😀 \u2028",
    "null",
    "NaN",
    "\x00",
]
DOUBLES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    -1.0,
    0.25,
    0.5,
    30.0,
    1e308,
    5e-324,
]
SIZES = [None, 0, -1, 1, 640, 640, 2**31 - 1]
TIMES = [
    None,
    datetime(1500, 3, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    datetime(2024, 6, 1, tzinfo=UTC),
    datetime(2024, 11, 3, 5, 30, 0, 120_000, tzinfo=UTC),
    datetime(2024, 11, 3, 6, 30, 0, 120_000, tzinfo=UTC),
    datetime(2025, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
]
COMMIT_TIMES = [
    CUTOFF + timedelta(microseconds=offset)
    for offset in (-(10**12), -(10**9), -2, -1, -1, 0, 1)
]
ASSET_IDS = [-3, *range(2, 60), 64, 65, 70, *range(80, 140), 2**53 + 1]
CATEGORY_IDS = [-1, *range(18), 2**53 + 1]
BRANCHES = ["main", "main", "review", "review", "fix/a b", ""]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the input tables to `folder` as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, table in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


class EdgeCaseCatalogue:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.objects = self.make_objects()
        self.uris = [
            f"s3a://{row['bucket']}/{row['object_name']}" for row in self.objects
        ]

    def tables(self) -> dict[str, list[dict]]:
        assets = [self.asset(asset_id) for asset_id in ASSET_IDS]
        return {
            "stored_objects": self.objects,
            "assets": self.with_copies(assets),
            "annotations": self.with_copies(self.annotations()),
            "branch_edits": self.with_copies(self.edits(assets)),
            "table_snapshots": self.snapshots(),
            "splits": self.with_copies([self.split() for _ in range(50)]),
            "import_user": self.with_copies([self.log_row() for _ in range(50)]),
            "dataset_info": [self.dataset(dataset_id) for dataset_id in range(24)],
            "categories": [self.category(category_id) for category_id in CATEGORY_IDS],
            "sensors": [self.sensor(sensor_id) for sensor_id in range(8)],
            "licenses": [
                {"license_id": n, "name": self.pick(TEXTS), "notes": self.pick(TEXTS)}
                for n in range(6)
            ],
            "annotate_user": [
                self.user(user_id)
                for user_id in ("10", "9", "😀", "\uffff", "", "a", "B", "c")
            ],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def some(self, pool: list, max_size: int = 4) -> list | None:
        return (
            None
            if self.random.random() < 0.2
            else self.random.choices(pool, k=self.random.randint(0, max_size))
        )

    def make_objects(self) -> list[dict]:
        prefixes = [f"{name}/" for name in self.random.sample(DATA_NAMES[1:], 7)] + [
            "",
            "/",
            "new/x//",
            "new/y/",
        ]
        buckets = ["inbox", "inbox", "media", "media", "mirror"]
        object_keys = {
            (self.pick(buckets), self.pick(prefixes) + self.pick(OBJECT_FILES))
            for _ in range(200)
        }
        object_keys |= {
            (self.pick(buckets), prefix + self.pick(["l.csv", ".csv", "l.CSV"]))
            for prefix in prefixes * 3
        }
        contents = [b"", b"\x00", b"same", b"same", b"PK\x05\x06" * 9]
        return [
            {
                "bucket": bucket,
                "object_name": name,
                "size_bytes": self.pick(
                    [
                        0,
                        1,
                        65_536,
                        196_608,
                        2**28,
                        2**29,
                        2**29 + 1,
                        2**30 + 1,
                        2**45 + 65_536,
                    ]
                ),
                "last_modified": self.pick(TIMES[1:]),
                "content": (
                    self.label_file()
                    if name.lower().endswith(".csv")
                    else self.pick([*contents, *[self.random.randbytes(9)] * 20])
                ),
            }
            for bucket, name in sorted(object_keys)
        ]

    def label_file(self) -> bytes:
        # Some of these lines are intentionally malformed.
        numbers = ["1", "-2.5", "007", "0.0"] * 12 + [
            "",
            "1.",
            ".5",
            "1e3",
            "+1",
            "٣",
            " 1",
            "1\r",
            "1\u2028",
            "NaN",
        ]

        def make_line() -> str:
            text_fields = [
                self.pick([*OBJECT_FILES[:6], "y/a.jpg"]),
                self.pick(SPLIT_NAMES[1:]),
                self.pick(LABELS[1:]),
            ]
            return ",".join(
                [*text_fields, *self.random.choices(numbers, k=5)][
                    : self.pick([7] * 9 + [0, 3, 8])
                ]
            )

        return (
            "".join(
                make_line() + self.pick(["\n", "\r\n"])
                for _ in range(self.pick([0, 1, 30, 30]))
            )
            + make_line()
        ).encode()

    def uri(self) -> str | None:
        moved_uri = self.pick(self.uris).replace("//media/", "//gone/")
        malformed_uris = [
            None,
            "",
            "s3a://media",
            "s3a://media/",
            "s3a:///a.jpg",
            "S3A://media/a.jpg",
            "s3a://media/\n",
        ]
        return self.pick(
            [self.pick(self.uris)] * 5 + [moved_uri, self.pick(malformed_uris)]
        )

    def asset(self, asset_id: int) -> dict:
        valid_values = {
            "width": 640,
            "height": 480,
            "depth": 3,
            "duration": 30.0,
            "point_count": 1,
            "frame_rate": 25.0,
        }
        edge_values = {
            name: self.pick(DOUBLES if isinstance(value, float) else SIZES)
            for name, value in valid_values.items()
        }
        return {
            "asset_id": asset_id,
            "data_name": self.pick(DATA_NAMES + ["roads"] * 10),
            "filename": self.pick(FILENAMES),
            "uri": self.uri(),
            "source_type": self.pick(
                [None, "Image", "image", "image", "video", "video", "point_cloud"]
            ),
            **{
                name: self.pick(
                    [valid_values, valid_values, valid_values, edge_values]
                )[name]
                for name in valid_values
            },
            "sensor_id": self.some([None, 0, 1, 2, 3, 4, 5, 99], 3),
            "timestamp": self.pick(TIMES),
            "location": self.pick(TEXTS),
        }

    def annotations(self) -> list[dict]:
        shapes = [self.shape() for _ in range(500)]
        prefixes = ["", "A", "😀", "\uffff"]
        return [
            {
                "annotation_id": f"{self.pick(prefixes)}{index:x}",
                "split_name": self.pick(SPLIT_NAMES),
                **shape,
            }
            for index, shape in enumerate(self.with_copies(shapes))
        ]

    def shape(self) -> dict:
        coord_sys = self.pick([None, "Pixel", "pixel", "pixel", "relative", "relative"])
        coordinates = DOUBLES + [0.25, 0.5, 0.5000005, 0.500002, 320.0] * 6
        geometries = {
            "bbox2d": {
                name: self.pick(coordinates) for name in ("x", "y", "width", "height")
            }
            | {"coord_sys": coord_sys},
            "file_ref": {
                "uri": self.uri(),
                "width": self.pick(SIZES),
                "height": self.pick([None, 480, 1]),
            },
            "bbox3d": {
                "center": self.some(DOUBLES, 3),
                "size": self.pick([None, [0.0, None, NAN]]),
            },
            "polygon": {
                "points": self.some([None, [], [0.0, NAN], [-0.0, NAN], [None]])
            },
            "keypoints": {
                "points": self.some(DOUBLES, 3),
                "num_joints": self.pick(SIZES),
            },
        }
        field_by_type = dict(
            zip(["bbox2d", "seg_mask", "bbox3d", "seg_poly", "keypoints"], geometries)
        )
        type_name = self.pick(
            [*field_by_type, "bbox2d", "bbox2d", "multi_label", None, "", "BBOX2D"]
        )
        geometry = (
            {field_by_type[type_name]: geometries[field_by_type[type_name]]}
            if type_name in field_by_type
            else {}
        )
        random_field = self.pick(list(geometries))
        category_ids = [None, 99, *CATEGORY_IDS[:-4], CATEGORY_IDS[-1]]
        return {
            "asset_id": self.pick(
                [None, 0, 61, 62, 71, 150, 2**60, *ASSET_IDS, *[5] * 60]
            ),
            "annotation_type": type_name,
            "category_id": self.pick(category_ids + [None] * 4),
            "category_ids": self.pick([None, self.some(category_ids)]),
            "geometry": self.pick(
                [geometry] * 6
                + [
                    None,
                    {},
                    {random_field: {}},
                    {random_field: geometries[random_field], **geometry},
                ]
            ),
        }

    def edits(self, assets: list[dict]) -> list[dict]:
        edited_assets = assets[:12] + [
            self.asset(asset_id) for asset_id in range(200, 212)
        ]
        variants = [
            [row, row | {"location": "moved"}, self.asset(row["asset_id"]), {}]
            for row in edited_assets
        ]
        edits = []
        for asset_variants in self.random.choices(variants + [variants[0]] * 8, k=260):
            is_delete = self.random.random() < 0.2
            row = {} if is_delete else self.pick(asset_variants)
            header = {
                "asset_id": asset_variants[0]["asset_id"],
                "branch": self.pick(BRANCHES),
                "is_delete": is_delete,
            }
            edits.append(row | header)
        conflict_free_assets = [self.asset(asset_id) for asset_id in (40, 41, 42, 300)]
        edits += [
            {**row, "branch": "apart", "is_delete": row["asset_id"] == 40}
            for row in conflict_free_assets
        ]
        ids = self.random.sample(range(2**53, 2**53 + 1000), len(edits))
        commit_metadata = [
            {"edit_id": edit_id, "committed_at": self.pick(COMMIT_TIMES)}
            for edit_id in ids
        ]
        return [edit | metadata for edit, metadata in zip(edits, commit_metadata)]

    def snapshots(self) -> list[dict]:
        ids = [*self.random.sample(range(2**62, 2**62 + 500), 119), 2**63 - 1]
        parent_ids = [
            self.pick([ids[index - 1]] * 12 + [None, 5, self.pick(ids)])
            for index in range(len(ids))
        ]
        parent_ids[:4] = ids[0], ids[2], ids[1], ids[2]
        return [
            {
                "snapshot_id": snapshot_id,
                "parent_id": parent_id,
                "branch": self.pick(BRANCHES),
                "table_name": self.pick(["a.t", "a.t", "a.T", ""]),
                "committed_at": self.pick(COMMIT_TIMES),
                "operation": "append",
                "data_files": self.some(
                    [None, "", *(f"f{index}" for index in range(60))]
                )
                or [],
            }
            for snapshot_id, parent_id in zip(ids, parent_ids)
        ]

    def split(self) -> dict:
        return {
            "dataset_id": self.pick([None, 99, -1, *range(8)]),
            "split_name": self.pick(SPLIT_NAMES),
            "asset_ids": self.some([None, 0, 61, 5, 5, 5, *ASSET_IDS], 8),
            "count": self.pick([None, 0, 1, 2, 3]),
        }

    def log_row(self) -> dict:
        return {
            "username": self.pick(USERNAMES),
            "import_time": self.pick(TIMES),
            "last_updated_time": self.pick(TIMES),
            "dataset_name": self.pick(DATA_NAMES),
        }

    def dataset(self, dataset_id: int) -> dict:
        return {
            "dataset_id": dataset_id,
            "data_name": self.pick(DATA_NAMES) if dataset_id else "roads",
            "status": self.pick([None, "draft", "Draft", "reviewed"]),
            "is_public": self.pick([None, False, True, True, True]),
            "date_created": self.pick(TIMES),
            "license_id": self.pick([None, 0, 1, 2, 99]),
            "description": self.pick(TEXTS),
        }

    def category(self, category_id: int) -> dict:
        names = {"name": self.pick(LABELS[:-1]), "supercategory": self.pick(LABELS)}
        return {"category_id": category_id, **names, "domain": self.pick(DATA_NAMES)}

    def sensor(self, sensor_id: int) -> dict:
        return {
            "sensor_id": sensor_id,
            "type": self.pick(TEXTS),
            "extrinsics": self.some(DOUBLES),
        }

    def user(self, user_id: str) -> dict:
        return {
            "user_id": user_id,
            "username": self.pick(USERNAMES[:5]),
            "organization": self.pick(TEXTS),
        }
