"""Commands for named queries and maintenance."""

import inspect
import json

from pyspark.sql import SparkSession

from folioflow.plans import get_named_queries
from folioflow.sources.versions import (
    VersionedFolder,
    get_current_output_path,
    replace_output,
)


def queries(_spark: SparkSession) -> None:
    """List the named queries and their parameter defaults."""
    for name, query_fn in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        for parameter in list(inspect.signature(query_fn).parameters.values())[2:]:
            print(f"    {parameter.name} = {json.dumps(parameter.default)}")


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    parameters: str = "{}",
) -> None:
    """Run a named query and either write the result as Parquet or print its first rows.

    Pass query parameters as a JSON object, such as '{"year": 2021}'.
    """
    named_queries = get_named_queries()
    if name not in named_queries:
        raise SystemExit(
            f"There is no query named {name}; the command 'queries' lists them."
        )
    result_df = named_queries[name](spark, data, **json.loads(parameters))
    if output:
        with replace_output(spark, output, name) as path:
            result_df.write.parquet(path)
    else:
        result_df.show()


def current(spark: SparkSession, output: str, name: str) -> None:
    """Print the path to the current version of a job's named output, for use by other tools."""
    print(get_current_output_path(spark, output, name))


def superseded(spark: SparkSession, folder: str) -> None:
    """List superseded versions of a store, index, table or output, which new readers ignore."""
    for path in VersionedFolder(spark, folder).superseded():
        print(path)
