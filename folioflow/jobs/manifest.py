"""Write the manifest of exam files."""

from pyspark.sql import DataFrame

from folioflow.operators.catalog.manifest import manifest_entries
from folioflow.sources.formats import write_json_lines
from folioflow.sources.versions import replace_output
from folioflow.sources.workspace import materialization_scope

MANIFEST = "manifest"


@materialization_scope()
def write_manifest(pages: DataFrame, output_dir: str) -> DataFrame:
    """Rebuild the manifest in `output_dir` from the listing pages and return the stored rows."""
    entries = manifest_entries(pages).orderBy("ano", "tipo", "arquivo", "url")
    with replace_output(pages.sparkSession, output_dir, MANIFEST) as path:
        return write_json_lines(entries, path)
