"""Save and load pooled models by name, with their features, hyperparameters and feature importances."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.arrow import create_local_df
from tickloom.models.ml_format import load_spark_model
from tickloom.models.pooled import Model, PooledModel
from tickloom.models.recipes import SEARCH_SPACE, build_model_config
from tickloom.models.trees import StackedModel, get_model_params, get_base_models
from tickloom.sources import results


def save_models(
    spark: SparkSession, base_dir: str, models: Mapping[str, Model]
) -> None:
    """Replace ``base_dir/models`` with a new version. Spark ML writes the trees; all else goes in the manifest."""
    path = results.get_next_version_path(spark, f"{base_dir}/models")
    subdirs = {}
    manifest = {}
    for name, model in models.items():
        specs = []
        for base in get_base_models(model):
            if id(base) not in subdirs:
                subdirs[id(base)] = f"{base.recipe.name}_{len(subdirs)}"
                base.fitted.write().session(spark).save(f"{path}/{subdirs[id(base)]}")
            specs.append(
                {
                    "kind": base.recipe.name,
                    "settings": asdict(base.recipe),
                    "importances": dict(
                        zip(base.features, base.importances().tolist())
                    ),
                    "folder": subdirs[id(base)],
                }
            )
        weights = list(model.weights) if isinstance(model, StackedModel) else None
        manifest[name] = {
            "features": list(model.features),
            "parts": specs,
            "weights": weights,
        }
    results.complete_version(spark, path, manifest)


def load_models(
    spark: SparkSession, base_dir: str, names: Sequence[str] | None = None
) -> dict[str, Model]:
    """Load the named models, or all models by default, from the latest version under ``base_dir``."""
    latest_version = results.get_latest_version(spark, f"{base_dir}/models")
    if latest_version is None:
        raise FileNotFoundError(f"No stored models at {base_dir}/models")
    (path, manifest), cache = latest_version, {}
    unknown = [name for name in names or () if name not in manifest]
    if unknown:
        raise ValueError(
            f"Unknown model {unknown[0]!r}; stored are {', '.join(manifest)}"
        )

    def load_model(entry: Mapping[str, Any]) -> Model:
        for spec in entry["parts"]:
            if spec["folder"] not in cache:
                model_type, model_path = spec["kind"], f"{path}/{spec['folder']}"
                config = build_model_config(
                    model_type,
                    **{
                        name: spec["settings"][name]
                        for name in (*SEARCH_SPACE[model_type], "seed")
                    },
                )
                fitted = load_spark_model(spark, model_path, model_type)
                importances = list(spec["importances"].values())
                cache[spec["folder"]] = PooledModel(
                    config, entry["features"], fitted, model_path, importances
                )
        base_models = [cache[spec["folder"]] for spec in entry["parts"]]
        return (
            base_models[0]
            if entry["weights"] is None
            else StackedModel(base_models, entry["weights"])
        )

    return {name: load_model(manifest[name]) for name in names or manifest}


def describe_models(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Return a DataFrame with each model's name, type and parameters."""
    rows = []
    for name, model in models.items():
        model_type = (
            "logistic stack"
            if isinstance(model, StackedModel)
            else model.recipe.description
        )
        rows.append((name, model_type, json.dumps(get_model_params(model))))
    return create_local_df(
        spark, rows, "model_name string, model_type string, parameters string"
    )
