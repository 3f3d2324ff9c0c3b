"""Registry of streaming tables built from silver, mapping each table name to its update and read functions."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierworks.layers import gold
from tierworks.layers.audit import Audit
from tierworks.plans import dimensions
from tierworks.plans.lakehouse import Lakehouse
from tierworks.schemas import DEVICE, SOURCES, SUBSCRIPTION, Source
from tierworks.sources.table import APPEND, COMPACT, Table
from tierworks.streaming import followers
from tierworks.streaming.daily_counts import (
    daily_counts_table,
    seen_device_ids_table,
    follow_daily_counts,
)


class StreamingTable(NamedTuple):
    catch_up: Callable[[], None]
    read: Callable[[], DataFrame]


def build_streaming_tables(lake: Lakehouse, audit: Audit) -> dict[str, StreamingTable]:
    """Return the streaming tables by name. Each has its own checkpoint, so it can be updated independently."""
    tables = {}

    def register(
        name: str,
        sources: Sequence[Source],
        follow: Callable,
        read: Callable,
        *state: Table,
    ) -> None:
        tables[name] = StreamingTable(
            partial(follow_silver, lake, name, sources, partial(follow, lake), state),
            read,
        )

    # These two recount from zero on a new checkpoint, so they need no truncation and readers never see them emptied.
    for spec, source, follow in (
        (gold.PARTNERSHIPS, SUBSCRIPTION, followers.follow_purchase_counts),
        (gold.DEVICE_RANKING, DEVICE, followers.follow_device_ranking),
    ):
        register(
            spec.name, [source], partial(follow, audit=audit), lake.gold(spec).read
        )

    devices = followers.streamed_device_days_table(lake)
    obt = followers.streamed_wide_table(lake)
    register(
        "devices_streamed",
        [DEVICE],
        partial(followers.follow_device_days, audit=audit),
        devices.read,
        devices,
    )
    register(
        "obt_streamed",
        SOURCES,
        followers.follow_wide_table,
        obt.read,
        obt,
        followers.join_state_table(lake),
    )
    for source in SOURCES:
        current, follow = dimensions.current_table(lake, source), partial(
            followers.follow_current_state, source=source
        )
        register(
            f"{source.table}_current", [source], follow, current.read, current.table
        )

    history = dimensions.status_history(lake)
    counts = daily_counts_table(lake)
    register(
        "status_history",
        [SUBSCRIPTION],
        followers.follow_status_history,
        history.read,
        history,
    )
    # Surrogate keys must stay stable regardless of changes to silver, so this table is never truncated.
    register(
        "user_keys",
        SOURCES,
        followers.follow_user_keys,
        dimensions.user_keys(lake).read,
    )
    register(
        "daily_device_counts",
        [DEVICE],
        follow_daily_counts,
        counts.read,
        counts.table,
        seen_device_ids_table(lake),
    )
    return tables


def follow_silver(
    lake: Lakehouse,
    name: str,
    sources: Sequence[Source],
    follow: Callable[..., None],
    state: Sequence[Table] = (),
) -> None:
    """Call ``follow`` with one stream per source, containing the committed appends that ``name`` has not processed.

    Any other change to silver, such as a repair, triggers a full refresh: the ``state`` tables are truncated, the
    checkpoint is reset, and the current silver snapshot is replayed. Compactions change no rows and are ignored.
    """
    silver = {source: lake.silver(source) for source in sources}
    bookmarks = {
        source: lake.bookmark(f"followed/{name}/{source.table}") for source in sources
    }
    versions = {
        source: max((commit.number for commit in silver[source].commits()), default=0)
        for source in sources
    }
    new_paths = {
        source: _get_appended_paths(
            silver[source], bookmarks[source].position(), versions[source]
        )
        for source in sources
    }

    paths = new_paths
    if None in new_paths.values():
        paths = {source: silver[source].paths(versions[source]) for source in sources}
        lake.restart_stream(name)
        for table in state:
            table.overwrite(table.read_paths([]))
    follow(*(silver[source].stream_paths(paths[source]) for source in sources))
    # Advance sources that triggered a full refresh last, so a failure between updates triggers the refresh again.
    for source in sorted(sources, key=lambda source: new_paths[source] is None):
        bookmarks[source].advance(versions[source])


def _get_appended_paths(
    table: Table, old_version: int, new_version: int
) -> list[str] | None:
    """Return the folders appended between two versions.

    Return None if there are changes other than appends and compactions, or if any commit or its data is missing.
    """
    new_commits = [
        commit
        for commit in table.commits()
        if old_version < commit.number <= new_version
    ]
    if any(commit.kind not in (APPEND, COMPACT) for commit in new_commits):
        return None
    folders = [commit.folder for commit in new_commits if commit.kind == APPEND]
    is_contiguous = {attempt.number for attempt in table.attempts()}.issuperset(
        range(old_version + 1, new_version + 1)
    )
    return (
        folders
        if is_contiguous
        and all(any(table.storage.data_files(folder)) for folder in folders)
        else None
    )
