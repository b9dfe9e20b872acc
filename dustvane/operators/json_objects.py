"""Parse a column of JSON objects."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.functions.json_text import flat_object_members, object_members


def with_json_object(
    df: DataFrame, name: str, source: str, members: Sequence[str]
) -> DataFrame:
    """Parse a string or binary column into a struct of ``members``. Missing members are null.

    The struct is null unless the source is exactly one JSON object. See
    :mod:`dustvane.functions.json_text` for the accepted syntax and the member accessors.
    """
    for step in _parsing_steps(name, source, tuple(members)):
        df = df.withColumn(name, step)
    return df


@cache
def _parsing_steps(
    name: str, source: str, members: tuple[str, ...]
) -> tuple[Column, ...]:
    """Build a fast path for flat payloads (nearly all), falling back to the general parser."""
    text = F.col(source).cast("string")
    parsed = F.col(name)
    fields = [
        F.when(parsed[i] != "", parsed[i]).alias(member)
        for i, member in enumerate(members)
    ]
    return (
        flat_object_members(text, members),
        F.when(parsed[len(members)] == "}", parsed).otherwise(
            object_members(text, members)
        ),
        F.when(parsed.isNotNull(), F.struct(*fields)),
    )
