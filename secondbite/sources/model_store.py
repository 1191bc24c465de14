"""Model persistence using a ``saved_models`` and a ``model_trees`` table in the same folder.

Each model is stored with its ordered feature list, which includes its categorical codes, so scoring
needs no other training artifacts. Each month has its own versioned folder, so saving one does not
affect the others. A path may also contain the two tables directly, for externally trained models.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from secondbite.cluster import collect_bounded, map_concurrently, create_small_dataframe
from secondbite.functions.months import Month
from secondbite.ml.model import Model, Split, Tree
from secondbite.schema import MODEL_TREES, SAVED_MODELS
from secondbite.sources import versions
from secondbite.sources.tables import read_table, table_path

# Models are sent to every executor, so this size limit is enforced on both save and load.
MAX_TREES = 1_000_000


def save_models(spark: SparkSession, path: str, models: Sequence[Model]) -> None:
    """Save models to ``path``, replacing any existing models for the same months."""
    for model in models:
        if len(model.trees) > MAX_TREES:
            raise ValueError(
                f"the model of {model.month} has more than {MAX_TREES} trees"
            )

    def save_model(model: Model) -> None:
        month = str(model.month)
        metadata_rows = [(month, model.bias, list(model.features))]
        tree_rows = [(month, *tree) for tree in model.trees]
        tables = {
            "saved_models.parquet": create_small_dataframe(
                spark, metadata_rows, SAVED_MODELS
            ),
            "model_trees.parquet": create_small_dataframe(
                spark, tree_rows, MODEL_TREES
            ),
        }
        versions.write_report(spark, f"{path}/month={month}", tables)

    map_concurrently(
        spark, save_model, {model.month: model for model in models}.values()
    )


def load_models(
    spark: SparkSession, path: str, months: Sequence[Month] | None = None
) -> list[Model]:
    """Load all models at ``path``, or only those available for ``months``, oldest first."""
    folders = _model_folders(spark, path)
    if months is None and not folders:
        raise ValueError(f"{path} holds no model")
    selected_months = sorted(folders if months is None else folders.keys() & months)
    return map_concurrently(
        spark, lambda month: _load(spark, folders[month], month), selected_months
    )


def load_latest_model(spark: SparkSession, path: str) -> Model:
    """Load the model for the latest month at ``path``."""
    return load_model(spark, path, None)


def load_model(spark: SparkSession, path: str, month: Month | None) -> Model:
    """Load the model for ``month``, or the latest if None. Raise ValueError if it is missing."""
    folders = _model_folders(spark, path)
    selected_month = month or max(folders, default=None)
    if selected_month not in folders:
        raise ValueError(f"{path} holds no model" + (f" of {month}" if month else ""))
    return _load(spark, folders[selected_month], selected_month)


def _model_folders(spark: SparkSession, path: str) -> dict[Month, str]:
    folders = {}
    shared_folder = versions.current_folder(spark, path)
    if versions.exists(spark, table_path(shared_folder, "saved_models")):
        month_rows = (
            read_table(spark, shared_folder, "saved_models")
            .select("model_month")
            .collect()
        )
        folders = {Month.parse(row.model_month): shared_folder for row in month_rows}
    for month in versions.partition_values(spark, path, "month"):
        if latest_version := next(
            versions.finished_versions(spark, f"{path}/month={month}"), None
        ):
            folders[Month.parse(month)] = latest_version.folder
    return folders


def _load(spark: SparkSession, folder: str, month: Month) -> Model:
    def read_month_rows(table_name: str) -> DataFrame:
        return read_table(spark, folder, table_name).filter(
            col("model_month") == str(month)
        )

    metadata = read_month_rows("saved_models").first()
    trees = [
        Tree(
            row.round_no,
            [*map(Split._make, row.splits)],
            row.leaf_values,
            row.leaf_weights,
        )
        for row in collect_bounded(
            read_month_rows("model_trees"), MAX_TREES, f"trees for {month}"
        )
    ]
    return Model(month, metadata.bias, metadata.features, sorted(trees))
