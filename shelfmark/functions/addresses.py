"""Addresses of stored files, `s3a://bucket/object_name`, and the parts of their names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME = "s3a://"

# Maps each file extension that is imported as an asset to its source_type.
MEDIA_TYPES = {".jpg": "image", ".png": "image", ".mp4": "video", ".pcd": "point_cloud"}

# Spark's partition directory name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Prefix for the SHA-256 digest that replaces a partition value that isn't safe as a directory name.
DIGEST_PARTITION = "__SHA256_"

# The name length limit on most file systems, and the characters Spark percent-encodes (3 bytes each) in directory names.
_MAX_FOLDER_NAME_BYTES = 255
_ESCAPED = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
_URI_PATTERN = rf"(?s)\A{SCHEME}([^/]+)/(.+)"


def build_object_uri(
    bucket: Column | str = "bucket", object_name: Column | str = "object_name"
) -> Column:
    return F.concat(F.lit(SCHEME), bucket, F.lit("/"), object_name)


def is_address(uri: Column | str) -> Column:
    """Check whether the URI includes both a bucket and an object name. Returns false for null."""
    return F.coalesce(F.regexp_like(uri, F.lit(_URI_PATTERN)), F.lit(False))


def extract_object_name(uri: Column | str) -> Column:
    return F.regexp_extract(uri, _URI_PATTERN, 2)


def is_folder_marker(object_name: Column | str = "object_name") -> Column:
    return F.endswith(object_name, F.lit("/"))


def extract_top_level_folder(name: Column | str) -> Column:
    """Return the first path segment, or the whole name if it has no slash."""
    return F.substring_index(name, "/", 1)


def base_name(name: Column | str) -> Column:
    """Return the text after the last slash, or the whole name if it has no slash."""
    return F.substring_index(name, "/", -1)


def parent_folder(name: Column | str) -> Column:
    """Return the path up to and including the last slash, or an empty string if it has no slash."""
    return F.left(name, F.length(name) - F.length(base_name(name)))


def enclosing_folders(folder: Column | str) -> Column:
    """Return every prefix of a folder path, e.g. ['', 'a/', 'a/b/'] for 'a/b/'."""
    max_depth = F.regexp_count(folder, F.lit("/"))
    parts = F.transform(F.split(folder, "/"), lambda part: F.concat(part, F.lit("/")))
    return F.transform(
        F.sequence(F.lit(0), max_depth),
        lambda depth: F.array_join(F.slice(parts, 1, depth), ""),
    )


def partition_name(column: str, ascii_only: bool = False) -> Column:
    """Return a string column's partition directory name: the value if it round-trips safely, otherwise its digest.

    Spark reads empty strings back as null, and names starting with two underscores are reserved for markers.
    """
    value = F.col(column)
    is_encodable = (
        value.rlike(r"\A\p{ASCII}*\z") if ascii_only else F.is_valid_utf8(value)
    )
    is_safe = ~value.startswith("__") & ~value.contains("\0") & is_encodable
    escaped_bytes = F.octet_length(value) + 2 * F.regexp_count(value, F.lit(_ESCAPED))
    has_valid_length = escaped_bytes.between(
        1, _MAX_FOLDER_NAME_BYTES - len(f"{column}=".encode())
    )
    return F.when(is_safe & has_valid_length, value).otherwise(
        F.concat(F.lit(DIGEST_PARTITION), F.sha2(value, 256))
    )


def extension(name: Column | str) -> Column:
    """Return the file extension including the dot, or an empty string if the base name has no dot."""
    base = base_name(name)
    return F.when(
        base.contains("."), F.concat(F.lit("."), F.substring_index(base, ".", -1))
    ).otherwise("")


def without_extension(name: Column | str) -> Column:
    return F.left(name, F.length(name) - F.length(extension(name)))


def media_type(name: Column | str) -> Column:
    """Look up the source_type by file extension, ignoring case. Returns null for unsupported extensions."""
    type_by_extension = F.create_map(
        *(F.lit(text) for pair in MEDIA_TYPES.items() for text in pair)
    )
    return F.try_element_at(type_by_extension, F.lower(extension(name)))
