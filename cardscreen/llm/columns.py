"""Names that keep a table's columns apart from those that an operator adds."""

from pyspark.sql import DataFrame


def own_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with numbered columns, and the new name of each old one."""
    names = {name: f"column {i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names
