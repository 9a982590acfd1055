"""Parse incoming label files: unquoted UTF-8 `.csv` objects with the fields `file,split,label,x,y,width,height`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.addresses import build_object_uri, parent_folder
from shelfmark.functions.annotations import BOX_NUMBERS
from shelfmark.sources.objects import contents

LINES_PER_BLOCK = 10_000

_TEXT_FIELDS = ("file", "split", "label")
_LABEL_LINE_PATTERN = r"\A[^,]*,[^,]*,[^,]*(?:,-?[0-9]+(?:\.[0-9]+)?){4}\z"


def filter_label_files(objects_df: DataFrame) -> DataFrame:
    return objects_df.filter(F.col("object_name").endswith(".csv"))


def read_label_lines(objects_df: DataFrame) -> DataFrame:
    """Parse the label files in `objects_df` into one row per non-empty line.

    Every row has file_path, line_no (1-based, counting empty lines), the raw `text` and is_well_formed. The parsed
    columns are null for malformed lines: `uri` (the labelled file, resolved against the label file's folder),
    split, label, x, y, width and height. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    lines_df = (
        _split_into_line_blocks(contents(filter_label_files(objects_df)))
        .select(
            "file_path",
            "folder",
            "block",
            F.posexplode("lines").alias("line_index", "text"),
        )
        .filter(F.col("text") != "")
        .withColumn(
            "fields",
            F.when(F.col("text").rlike(_LABEL_LINE_PATTERN), F.split("text", ",")),
        )
    )
    fields = {
        name: F.get("fields", index)
        for index, name in enumerate((*_TEXT_FIELDS, *BOX_NUMBERS))
    }
    return lines_df.select(
        "file_path",
        (F.col("block") * LINES_PER_BLOCK + F.col("line_index") + 1).alias("line_no"),
        "text",
        F.col("fields").isNotNull().alias("is_well_formed"),
        F.concat("folder", fields["file"]).alias("uri"),
        fields["split"].alias("split"),
        fields["label"].alias("label"),
        *(fields[name].cast("double").alias(name) for name in BOX_NUMBERS),
    )


def _split_into_line_blocks(files_df: DataFrame) -> DataFrame:
    """Split each file into numbered blocks of lines and repartition so that large files are parsed in parallel."""
    lines_df = files_df.select(
        build_object_uri().alias("file_path"),
        parent_folder(build_object_uri()).alias("folder"),
        F.split(F.make_valid_utf8(F.col("content").cast("string")), r"\r?\n").alias(
            "all_lines"
        ),
    )
    block_starts = F.sequence(F.lit(1), F.size("all_lines"), F.lit(LINES_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice("all_lines", start, LINES_PER_BLOCK)
    )
    blocks_df = lines_df.select(
        "file_path", "folder", F.posexplode(blocks).alias("block", "lines")
    )
    return blocks_df.repartition("file_path", "block")
