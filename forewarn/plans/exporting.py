"""Export lake layers for tools that run outside Spark."""

from pyspark.sql import DataFrame

from forewarn.sources.exports import export_by_service
from forewarn.sources.lake import Lake

# Exportable layers, each mapped to its row ID column.
LAYER_ID_COLUMNS = {
    **dict.fromkeys(("raw", "bronze", "quarantine", "silver"), "record_id"),
    "gold": "prediction_id",
}


def export_layer(lake: Lake, layer: str, output_dir: str) -> DataFrame:
    """Export a layer partitioned by date and service. Return the file manifest, also saved in the `export` report."""
    table = getattr(lake, layer).recovered()
    manifest_df = export_by_service(
        table.read(), output_dir, list(table.schema), LAYER_ID_COLUMNS[layer]
    )
    lake.write_report("export", **{layer: manifest_df})
    return manifest_df
