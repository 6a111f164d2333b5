"""Document keys and column pass-through for the corpus operators.

These rules apply to every operator, in addition to its own docstring:

- A document is identified by its id and text. Rows that match on both are the same document, and
  each receives that document's result. Rows that share only the id are different documents.
- Documents are ordered by id, nulls last, with ties broken by a hash of the text.
- Input columns pass through unchanged, regardless of their names. An input column whose name
  matches a result column (case-insensitively) is replaced by the result.
- An empty input produces an empty result with the usual schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.columns import evaluate_once

KEY_COLUMNS = ["id", "variant"]
NULL_ID = 2**63 - 1


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_keyed_rows(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select the non-null `KEY_COLUMNS`, `text`, and a `rest` struct of the other input columns."""
    source_id = quoted_col(id_column).cast("long")
    text = quoted_col(text_column).cast("string")
    passthrough_columns = [
        quoted_col(name) for name in df.columns if name != text_column
    ]
    return df.select(
        F.coalesce(source_id, F.lit(NULL_ID)).alias("id"),
        evaluate_once(F.xxhash64(text, source_id.isNull())).alias("variant"),
        text.alias("text"),
        F.struct(*passthrough_columns).alias("rest"),
    )


def from_keyed_rows(
    keyed_rows: DataFrame,
    input_columns: Sequence[str],
    result_columns: Sequence[str],
    text_column: str = "text",
) -> DataFrame:
    """Invert `to_keyed_rows`: restore `input_columns` and append `result_columns`."""
    replaced_names = {name.lower() for name in result_columns}
    return keyed_rows.select(
        *(
            (F.col("text") if name == text_column else F.col("rest")[name]).alias(name)
            for name in input_columns
            if name.lower() not in replaced_names
        ),
        *result_columns,
    )


def given_id(key: Column) -> Column:
    """Convert the `id` key column back to the original id, mapping `NULL_ID` to null."""
    return F.nullif(key, F.lit(NULL_ID))
