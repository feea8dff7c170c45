"""Master data clean-up: one row per account and per vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import master_data as MD
from kerbside.session import new_run_dir
from kerbside.sources.sinks import write_snapshot_table, write_table
from kerbside.sources.tables import TableSet

# Entity table -> its id, the column that names the entity, and the tables that refer to it.
ENTITIES = {
    "users": ("user_id", "email", ("vehicles", "reservations", "fines")),
    "vehicles": ("vehicle_id", "plate_number", ("parking_records", "reservations", "fines")),
}


def master_data_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge repeated accounts and vehicles, and repoint what refers to them.

    Writes the list of merges and the changed tables under ``tables/``;
    returns the list, one row per dropped account or vehicle.
    """
    folder = (out_dir or new_run_dir(spark, "master-data")).rstrip("/")
    t = TableSet(spark, root)
    found = []
    for name, (key, label, referring) in ENTITIES.items():
        dropped = MD.with_reference_counts(MD.repeated_entities(t.table(name), key, label), key,
                                           [t.table(r) for r in referring])
        found.append(dropped.select(F.lit(name).alias("table_name"), "dropped_id", "kept_id", "references_moved"))
    # Read back, the list has a known size, so that repointing broadcasts a short one and leaves the facts in place.
    merges = write_table(found[0].unionByName(found[1]), f"{folder}/merges")

    changed = {name: t.table(name) for name in ("users", "vehicles", "parking_records", "reservations", "fines")}
    for name, (key, _, referring) in ENTITIES.items():
        dropped = merges.where(F.col("table_name") == name)
        changed[name] = changed[name].join(dropped.select(F.col("dropped_id").alias(key)), key, "left_anti")
        for r in referring:
            changed[r] = MD.repointed(changed[r], key, dropped)
    for name, df in changed.items():
        write_snapshot_table(name, df, f"{folder}/tables")
    return merges
