"""Bulk changes to stored tables: keyed updates, merges of re-sent rows,
vocabulary normalisation and cascading deletes.

Every change writes new table versions through a TableStore; inputs are never
overwritten, so a failed job leaves the previous versions intact and can simply
be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions.columns import capitalized, norm_contract_type
from haulwise.plans.current import LOT_COLS, latest_per_key
from haulwise.plans.integrity import missing_parents
from haulwise.schema import CONTRACT_TYPES, LICENCES, MAKES, PRIMARY_KEYS, REFERENCES, ROLES, VEHICLE_CLASSES
from haulwise.sources.store import TableStore


def apply_updates(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Keyed column update: columns present in `changes` replace the stored value where the key matches.

    A left join on the key; rows without a change keep their values.
    """
    changed = [c for c in changes.columns if c not in key]
    renamed = changes.select(*key, *[F.col(c).alias("_new_" + c) for c in changed],
                             F.lit(True).alias("_matched"))
    joined = table.join(renamed, key, "left")
    return joined.select(*[F.when(F.col("_matched"), F.col("_new_" + c)).otherwise(F.col(c)).alias(c)
                           if c in changed else F.col(c) for c in table.columns])


class LotUpserter:
    """Merges batches of typed lots into the stored lot table, one row per waybill.

    Merge on read: a batch appends its distinct lot versions as one part of
    `lot_versions`, labelled by the batch id, so merging costs the size of the
    batch, not of the table. A batch whose part is already committed is
    skipped, and a batch interrupted before its part committed leaves nothing
    readable and is simply merged again. The current table is the pick of the
    latest version per waybill over all parts; the pick is associative and
    idempotent, so it does not depend on how the lots were split into batches
    or on their order. `current()` computes it, and `materialize()` writes it
    as the next version of `lot`.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def merge(self, typed: DataFrame, batch_id: str) -> bool:
        """Merge one batch; returns False when the batch was already merged."""
        if self.store.has_part("lot_versions", batch_id):
            return False
        rows = typed.filter(F.col("status") == "ok").select(*LOT_COLS).distinct()
        self.store.add_part("lot_versions", rows, batch_id)
        return True

    def current(self) -> DataFrame:
        versions = self.store.read_parts("lot_versions")
        out = latest_per_key(versions, ["waybill"], ["received_at", "weight", "tracking_id", "goods"],
                             ["tracking_id", "weight", "goods", "received_at"])
        return out.select(*LOT_COLS, "versions")

    def materialize(self) -> DataFrame:
        return self.store.write("lot", self.current())


# ---------------------------------------------------------------- vocabularies

def _canonical(table: str, column: str) -> tuple[Column, list[str]]:
    trimmed = F.trim(F.col(column))
    forms = {
        ("clerk", "role"): (F.lower(trimmed), ROLES),
        ("vehicle", "vehicle_class"): (F.lower(trimmed), VEHICLE_CLASSES),
        ("vehicle", "make"): (capitalized(trimmed), MAKES),
        ("driver", "licence"): (F.upper(trimmed), LICENCES),
        ("contract", "contract_type"): (norm_contract_type(trimmed), CONTRACT_TYPES),
    }
    return forms[(table, column)]


VOCABULARY_COLUMNS = [("clerk", "role"), ("vehicle", "vehicle_class"), ("vehicle", "make"),
                      ("driver", "licence"), ("contract", "contract_type")]


def canonical_value(table: str, column: str) -> Column:
    """The canonical spelling when it is an allowed value, else the value unchanged (null stays null)."""
    form, allowed = _canonical(table, column)
    return F.when(form.isin(allowed), form).otherwise(F.col(column))


def normalize_table(table: str, df: DataFrame) -> DataFrame:
    """The table with its vocabulary columns rewritten to canonical spelling; other columns untouched."""
    cols = {c for t, c in VOCABULARY_COLUMNS if t == table}
    return df.select(*[canonical_value(table, c).alias(c) if c in cols else F.col(c) for c in df.columns])


def vocabulary_changes(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct (table, key, column, old value) whose canonical spelling differs."""
    frames = []
    for table, column in VOCABULARY_COLUMNS:
        if table not in tables:
            continue
        new = canonical_value(table, column)
        key = PRIMARY_KEYS[table][0]
        frames.append(tables[table].filter(new != F.col(column)).select(
            F.lit(table).alias("tbl"), F.col(key).alias("row_key"), F.lit(column).alias("col"),
            F.col(column).alias("old_value"), new.alias("new_value")))
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


# ---------------------------------------------------------------- cascading deletes

def cascade_delete(tables: dict[str, DataFrame], table: str, keys: DataFrame,
                   checkpoint=None) -> dict[str, DataFrame]:
    """Remove the rows of `table` whose primary key is in `keys`, and every descendant row.

    Deletion follows the declared references from parent to child in
    dependency order: a child row goes when its reference matches no remaining
    row of the parent table, so children that had no parent before go as well.
    Returns only the tables that can lose rows, with their remaining rows;
    every other table is unchanged.

    Only keys move down the cascade. Each set of them is materialized once
    (`checkpoint`, by default the session's checkpoint folder), so a remaining
    table is one anti join per reference, not a chain.
    """
    cut = checkpoint or (lambda d: d.checkpoint(eager=True))
    key = PRIMARY_KEYS[table]
    remaining = {table: tables[table].join(keys.select(*key).distinct(), key, "left_anti")}
    held = {table: cut(remaining[table].select(*key).distinct())}
    for child in _descendants(table):
        refs = [r for r in REFERENCES if r.child == child and r.parent in held]
        if not refs or child not in tables:
            continue
        rows = tables[child]
        for ref in refs:
            rows = rows.join(cut(missing_parents(tables[child], ref, held[ref.parent])), ref.child_cols, "left_anti")
        remaining[child] = rows.select(*tables[child].columns)
        if any(r.parent == child for r in REFERENCES):
            held[child] = cut(rows.select(*PRIMARY_KEYS[child]).distinct())
    return remaining


def _descendants(table: str) -> list[str]:
    """Tables below `table` along the references, parents before children."""
    from haulwise.schema import TABLE_ORDER

    found = {table}
    for t in TABLE_ORDER:
        if any(r.child == t and r.parent in found for r in REFERENCES):
            found.add(t)
    return [t for t in TABLE_ORDER if t in found and t != table]
