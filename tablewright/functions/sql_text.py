"""Render rows as standard SQL for databases that can't read Spark's output files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.errors import SchemaError
from tablewright.functions.columns import column

# SQL literal template for each Spark type.
_TEMPLATES = {
    **dict.fromkeys(("boolean", "byte", "short", "integer", "long", "decimal"), "%s"),
    "string": "'%s'",
    "date": "DATE '%s'",
    "timestamp_ntz": "TIMESTAMP '%s'",
    "float": "CAST('%s' AS REAL)",
    "double": "CAST('%s' AS DOUBLE PRECISION)",
}
# Characters that would split a line or truncate the script if left unescaped.
_UNPRINTABLE = "\0\n\r"


def quoted_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def sql_literal(field: StructField) -> Column:
    """Render a column value as a single-line SQL expression. Raises :class:`SchemaError` for unsupported types."""
    if field.dataType.typeName() not in _TEMPLATES:
        raise SchemaError(
            f"{field.name} is {field.dataType.simpleString()}, which has no standard SQL literal"
        )
    text = column(field.name).cast("string")
    if field.dataType.typeName() == "string":
        text = F.replace(text, F.lit("'"), F.lit("''"))
        for char in _UNPRINTABLE:
            text = F.replace(text, F.lit(char), F.lit(f"' || CHR({ord(char)}) || '"))
    prefix, suffix = _TEMPLATES[field.dataType.typeName()].split("%s")
    return F.coalesce(F.concat(F.lit(prefix), text, F.lit(suffix)), F.lit("NULL"))


def insert_statement(table: str, schema: StructType) -> Column:
    """Render each row of ``schema`` as an ``INSERT`` statement for ``table``."""
    prefix = f"INSERT INTO {quoted_name(table)} ({', '.join(map(quoted_name, schema.names))}) VALUES ("
    return F.concat(
        F.lit(prefix), F.concat_ws(", ", *map(sql_literal, schema)), F.lit(");")
    )
