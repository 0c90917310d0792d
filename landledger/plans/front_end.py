"""Publish dashboard records as standalone JSON files with configurable paths and schemas.

``DEFAULT_FILES`` is the library's default layout. To serve an existing front end, describe its file
names and fields as ``FileSpec`` values.
"""

from __future__ import annotations

import json
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json

from landledger.operators.dimensions import Dimensions
from landledger.plans.publish import DOCUMENT_BUILDERS
from landledger.sources import json_lists, site
from landledger.sources.store import Store


@dataclass(frozen=True)
class FileSpec:
    """Specification for ``{"<list_name>": [{...}, ...]}`` files built from items of one ``kind``.

    ``path`` is a template whose ``{column}`` placeholders determine each item's output file.
    ``fields`` maps JSON field names to columns. Each file is streamed by a single task, so ``path``
    should partition the data into files small enough for a browser to load.
    """

    kind: str
    path: str
    list_name: str
    fields: Mapping[str, str]


DEFAULT_FILES = (
    FileSpec(
        "classes",
        "config/{id_data}/classes.json",
        "classes",
        {"id": "id_data_class", "name": "class_name"},
    ),
    FileSpec(
        "filters",
        "config/{id_data}/filters.json",
        "filters",
        {"id": "id_filter", "name": "filter_name", "minArea": "min_area"},
    ),
    FileSpec(
        "zones",
        "config/{id_data}/loinames.json",
        "loinames",
        {
            "id": "id_data_loi_loinames",
            "loi": "id_loi",
            "gid": "gid",
            "name": "zone_name",
        },
    ),
    FileSpec("layers", "config/{id_data}/lois.json", "lois", {"id": "id_loi"}),
    FileSpec(
        "periods",
        "config/{id_data}/periods.json",
        "periods",
        {"id": "id_period", "startDate": "start_date", "endDate": "end_date"},
    ),
    FileSpec(
        "data",
        "data/{id_data}/loi-{id_loi}/period-{id_period}.json",
        "data",
        {
            "period": "id_period",
            "loiname": "id_data_loi_loinames",
            "class": "id_data_class",
            "features": "n_features",
            "area": "area_deg2",
        },
    ),
)


def write_release(
    store: Store, output_dir: str, file_specs: Sequence[FileSpec] = DEFAULT_FILES
) -> DataFrame:
    """Write the files for all datasets to a new ``output_dir`` and return their paths and sizes.

    Previous releases are never modified, so the front end can switch once the new one is complete.
    """
    dims = Dimensions(store)
    manifests = [
        json_lists.write_lists(_build_items(dims, spec), output_dir).withColumn(
            "kind", lit(spec.kind)
        )
        for spec in file_specs
    ]
    return reduce(DataFrame.union, manifests).select(
        "path", "kind", "n_items", "n_bytes"
    )


def _build_items(dims: Dimensions, spec: FileSpec) -> DataFrame:
    items = site.items(spec.kind, DOCUMENT_BUILDERS[spec.kind](dims))
    sort_columns = ["item_no"] if "item_no" in items.columns else []
    item = struct(*[col(column).alias(name) for name, column in spec.fields.items()])
    return items.select(
        _render_template(spec.path).alias("path"),
        lit(f"{{{json.dumps(spec.list_name)}:[").alias("opening"),
        struct(*sort_columns, item).alias("order"),
        to_json(item, site.JSON_OPTIONS).alias("item"),
    )


def _render_template(template: str) -> Column:
    parts = []
    for text, column, _, _ in string.Formatter().parse(template):
        parts += [lit(text), col(column).cast("string")] if column else [lit(text)]
    return concat_ws("", *parts)
