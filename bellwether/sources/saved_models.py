"""Model persistence, versioned as ``models/<name>/<version>`` in a data directory so that saving never overwrites."""

from __future__ import annotations

from pyspark.ml import Model

from bellwether.sources.warehouse import Warehouse, glob


def save_model(warehouse: Warehouse, name: str, model: Model) -> None:
    """Save a model as the next version of ``name``."""
    next_version = max(_list_versions(warehouse, name), default=0) + 1
    model.save(f"{warehouse.output_dir}/models/{name}/{next_version:06d}")


def load_model(warehouse: Warehouse, name: str, model_type: type[Model]) -> Model:
    """Load the latest fully written version of ``name``."""
    versions = _list_versions(warehouse, name, "/data/_SUCCESS")
    if not versions:
        raise FileNotFoundError(f"No {name} model has been saved yet.")
    return model_type.load(versions[max(versions)])


def _list_versions(warehouse: Warehouse, name: str, marker: str = "") -> dict[int, str]:
    version_dirs = (
        path.removesuffix(marker)
        for data_dir in (warehouse.input_dir, warehouse.output_dir)
        for path in glob(warehouse.spark, f"{data_dir}/models/{name}/[0-9]*{marker}")
    )
    return {
        int(version_dir.rsplit("/", 1)[1]): version_dir for version_dir in version_dirs
    }
