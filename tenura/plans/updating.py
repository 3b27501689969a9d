"""Bringing stored tables up to date from the change feed instead of reloading them.

The store remembers each key's latest change since the last load. So the feed can be applied in pieces, in any
order and more than once: a late change never overwrites a newer one. Each job publishes all its tables at once,
and one that was stopped has changed no table and can simply be run again.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit

from tenura.operators.changes import CHANGE_ORDER, apply_changes, latest_changes
from tenura.operators.features import with_features
from tenura.operators.ingest import clean_records
from tenura.operators.ordering import deduplicate_by_key
from tenura.operators.tables import SubscriberTables
from tenura.plans.loading import DEFERRED, LATEST_CHANGES, TABLES, stored_tables
from tenura.plans.modelling import FEATURE_EXPORT, FEATURE_TABLE
from tenura.schema import RECORD_COLUMNS, require_columns
from tenura.sources.scratch import materialize, scratch_scope
from tenura.sources.store import Draft, Store

_CHANGE_COLUMNS = (*CHANGE_ORDER, "op", *RECORD_COLUMNS)


@scratch_scope()
def merge_feed(store: Store, feed: DataFrame, defer: bool = False) -> SubscriberTables:
    """Apply the feed's inserts, updates and deletes to the three stored tables, and return them.

    With `defer` the tables are neither read nor rewritten, which suits a few changes to large tables. `stored_tables`
    then applies the remembered changes as it reads, until a merge without `defer` writes them in.
    """
    tables = stored_tables(store)
    with store.update() as draft:
        changes = _get_latest_changes(store, draft, feed)
        if defer:
            draft.entries |= {
                output: store.entry(output) | {DEFERRED: True} for output in TABLES
            }
        else:
            draft.write_all(
                {
                    output: apply_changes(table, changes)
                    for output, table in zip(TABLES, tables)
                }
            )
    return stored_tables(store)


@scratch_scope()
def refresh_features(store: Store, feed: DataFrame) -> DataFrame:
    """Apply the feed to the stored feature table and its CSV copy, deriving features for changed subscribers only."""
    features = store.read(FEATURE_TABLE)
    with store.update() as draft:
        changes = with_features(_get_latest_changes(store, draft, feed))
        require_columns(
            changes, features.columns, "Build the feature table anew: the feed"
        )
        refreshed = draft.write(FEATURE_TABLE, apply_changes(features, changes))
        draft.export(FEATURE_EXPORT, refreshed)
    return refreshed


def _get_latest_changes(store: Store, draft: Draft, feed: DataFrame) -> DataFrame:
    """For each key in the feed, its latest change, whether that is in this feed or was in an earlier one."""
    require_columns(feed, _CHANGE_COLUMNS, "The feed")
    changes = clean_records(feed).select(
        *_CHANGE_COLUMNS, lit(True).alias("in_last_feed")
    )
    if not store.has(LATEST_CHANGES):
        return draft.write(LATEST_CHANGES, latest_changes(changes))
    earlier = store.read(LATEST_CHANGES).withColumn("in_last_feed", lit(False))
    latest = deduplicate_by_key(
        changes.unionByName(earlier), CHANGE_ORDER, in_last_feed=bool_or("in_last_feed")
    )
    # As a table of its own, a small feed is seen to be small, and the stored tables are then not shuffled.
    return materialize(
        draft.write(LATEST_CHANGES, latest).filter("in_last_feed"), "deciding-changes"
    )
