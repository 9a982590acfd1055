"""Replace personal identifiers with format-preserving pseudonyms using only Spark SQL expressions.

A pseudonym depends only on the key and the original value, so it is consistent across documents, runs and
corpora without a lookup table, join or shuffle. Anyone with the key can recover the original value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import temp_column_name, quoted
from shelfmark.llm.feistel import let, permute
from shelfmark.llm.identifiers import FORMATS, IdentifierFormat

_FOUND = temp_column_name("found")
_RESTORED = temp_column_name("restored")

# Don't match inside a longer word or number, but allow a time to follow a date.
_START = "(?<![0-9A-Za-z])"
_END = r"(?:(?![0-9A-Za-z])|(?=T\d\d:))"


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[IdentifierFormat] = FORMATS,
    listed_as: str = "pseudonyms",
) -> DataFrame:
    """Replace each valid identifier in `text`, and record its `kind` and new `value` in the `listed_as` column.

    The default formats are e-mail addresses, IBANs, payment cards, phone numbers, US social security numbers, IPv4
    addresses and dates. A pseudonym passes the same validation as the original, including checksums, and distinct
    values map to distinct pseudonyms. Invalid candidates and all other text are left unchanged. Matches don't
    overlap, so a card number in groups of four is missed if a preceding number, such as a year, matches as its
    first group.

    Null text stays null and has no pseudonyms. The full text is searched, and rows are processed independently.
    A digest of the key appears in the query plan, so event logs are as sensitive as the key itself.
    """
    return _replace_identifiers(docs, key, formats, listed_as, inverse=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[IdentifierFormat] = FORMATS
) -> DataFrame:
    """Reverse `pseudonymise`, given the same key and formats."""
    return _replace_identifiers(docs, key, formats, _RESTORED, inverse=True).drop(
        _RESTORED
    )


def _replace_identifiers(
    docs: DataFrame,
    key: str,
    formats: Sequence[IdentifierFormat],
    listed_as: str,
    inverse: bool,
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    pattern = _START + "(?:" + "|".join(fmt.pattern for fmt in formats) + ")" + _END
    text, matches = F.col("text"), F.col(_FOUND)
    # Every format contains a digit or an @, and prefiltering on those is much cheaper than running the full regex.
    candidates = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    replacements = F.transform(
        candidates, lambda value: _build_replacement(value, key, formats, inverse)
    )
    parts = F.zip_with(
        F.split(text, pattern),
        matches,
        lambda prefix, match: F.concat_ws("", prefix, match["value"]),
    )
    return (
        docs.withColumn(_FOUND, replacements)
        .withColumn(
            listed_as, F.filter(matches, lambda match: match["kind"].isNotNull())
        )
        .withColumn(
            "text",
            F.when(F.size(quoted(listed_as)) > 0, F.array_join(parts, "")).otherwise(
                text
            ),
        )
        .drop(_FOUND)
    )


def _build_replacement(
    value: Column, key: str, formats: Sequence[IdentifierFormat], inverse: bool
) -> Column:
    """Return a struct of a candidate's `kind` and new `value`. If invalid, kind is null and the value is unchanged."""
    first_valid_index = F.coalesce(
        *(
            F.when(
                value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), index)
            )
            for index, fmt in enumerate(formats)
        )
    )

    def replace(format_index: Column) -> Column:
        def select_by_format(
            build_expr: Callable[[IdentifierFormat], Column],
        ) -> Column:
            return F.coalesce(
                *(
                    F.when(format_index == index, build_expr(fmt))
                    for index, fmt in enumerate(formats)
                )
            )

        kind = select_by_format(lambda fmt: F.lit(fmt.kind))
        permuted_fields = permute(
            select_by_format(lambda fmt: fmt.fields(value)), key, kind, inverse
        )
        formatted = let(
            permuted_fields,
            lambda fields: select_by_format(lambda fmt: fmt.spell(value, fields)),
        )
        return F.struct(kind.alias("kind"), F.coalesce(formatted, value).alias("value"))

    return let(first_valid_index, replace)
