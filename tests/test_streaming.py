"""Test that streaming results are consistent across restarts, batch replays, compaction and late data."""

import datetime
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from tests.support.tables import assert_same_rows, collect_rows, run_duckdb_query
from yearwise.queries import streams, streams_sql
from yearwise.queries.catalog import get_query_registry
from yearwise.schema import ECONOMIC_RECORDS, RECORD_CHANGES, WIDE_PANEL
from yearwise.sources.snapshots import Draft, get_current_snapshot, history
from yearwise.sources.tables import DECLARED_SCHEMAS, read_table
from yearwise.stores import record_changes
from yearwise.stores.relational import TABLES, RelationalStore
from yearwise.streaming import stores, views
from yearwise.streaming.live_tables import (
    BUCKETS_SETTING,
    MERGE_INTERVAL_SETTING,
    LiveTables,
    Version,
)
from yearwise.streaming.replay import replay_as_stream

STREAMS = {
    name: query
    for name, query in get_query_registry().items()
    if query.__module__ == streams.__name__
}


def fail_on_second_batch(after_publish):
    original_publish = Draft.publish

    def failing_publish(pending, tables=None, **metadata):
        snapshot = (
            original_publish(pending, tables, **metadata)
            if metadata.get("batch") != 1 or after_publish
            else None
        )
        if metadata.get("batch") == 1:
            raise OSError("stopped")
        return snapshot

    return failing_publish


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_restarted_stream_commits_each_batch_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, published
):
    documents = replay_as_stream(
        read_table(spark, awkward_dir, "economic_records"), str(tmp_path / "input")
    )
    target = str(tmp_path / "live")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Draft, "publish", fail_on_second_batch(published))
        views.start_latest_documents_stream(documents, target).awaitTermination()
    views.start_latest_documents_stream(documents, target).awaitTermination()

    assert [snapshot.notes.get("batch") for snapshot in history(spark, target)] == [
        2,
        1,
        0,
        None,
    ]
    expected = run_duckdb_query(awkward_dir, streams_sql.STREAM_LATEST_DOCUMENTS)
    assert_same_rows(LiveTables(spark, target).read("latest"), expected)


@pytest.fixture(scope="module")
def plain_and_stopped_runs(spark, awkward_dir):
    """Run each stream uninterrupted, then with a failure and restart after its second batch writes."""
    compacting_session = spark.newSession()
    original_follow = LiveTables.follow
    compacting_session.conf.set(MERGE_INTERVAL_SETTING, "2")
    compacting_session.conf.set(BUCKETS_SETTING, "3")

    def fail_and_restart(live, stream, revise, trigger):
        def process_batch_and_fail(batch_df, revision):
            revise(batch_df, revision)
            if revision.before.notes["batch"] == 0:
                raise OSError("stopped")

        with pytest.raises(StreamingQueryException, match="stopped"):
            original_follow(
                live, stream, process_batch_and_fail, trigger
            ).awaitTermination()
        return original_follow(live, stream, revise, trigger)

    def run_all(session):
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(
                    lambda n: collect_rows(STREAMS[n](session, awkward_dir)), name
                )
                for name in STREAMS
            }

    # Run one stream alone first: it initializes Spark's callbacks for the process, which is not thread-safe.
    streams.stream_latest_documents(spark, awkward_dir)
    baseline = run_all(spark)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LiveTables, "follow", fail_and_restart)
        return baseline, run_all(compacting_session)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_baseline_after_mid_batch_restart_and_compaction(
    plain_and_stopped_runs, name
):
    baseline, restarted = plain_and_stopped_runs
    assert_same_rows(restarted[name].result(), baseline[name].result())


def test_redelivered_document_is_counted_once(spark, tmp_path):
    source = str(tmp_path / "input")
    target = str(tmp_path / "live")
    for ids in ("aab", "bc"):
        rows = [{"_id": digit * 24, "country_name": "Avalon"} for digit in ids]
        spark.createDataFrame(rows, ECONOMIC_RECORDS).write.mode("append").parquet(
            source
        )
        stream = spark.readStream.schema(ECONOMIC_RECORDS).parquet(source)
        views.start_latest_documents_stream(stream, target).awaitTermination()
    assert LiveTables(spark, target).read("latest").select(
        "record_count", "id"
    ).collect() == [(3, "c" * 24)]


def test_small_batch_prunes_buckets_and_validates_only_affected_years(
    spark, awkward_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    source = str(tmp_path / "input")
    target = str(tmp_path / "live")
    session.conf.set(BUCKETS_SETTING, "8")

    def ingest_batch(creates):
        rows = [
            {"seq": seq, "op": "create", "country_name": name, "year": year}
            for seq, name, year in creates
        ]
        session.createDataFrame(rows, RECORD_CHANGES).write.mode("append").parquet(
            source
        )
        stream = session.readStream.schema(RECORD_CHANGES).parquet(source)
        stores.start_record_change_stream(
            stream, RelationalStore.read(session, awkward_dir), target
        ).awaitTermination()

    ingest_batch([(seq, f"Land {seq % 20}", 2000 + seq // 20) for seq in range(200)])
    validated_seqs = []
    scanned_buckets = []
    validate = record_changes.judge_creates
    read = Version.read_buckets

    def spy_on_validation(creates, *args):
        validated_seqs.extend(row.seq for row in creates.collect())
        return validate(creates, *args)

    def spy_on_bucket_reads(version, name, buckets, matching=None):
        scanned_buckets.append(
            {path.split("/")[-2] for path in read(version, name, buckets).inputFiles()}
        )
        return read(version, name, buckets, matching)

    monkeypatch.setattr(record_changes, "judge_creates", spy_on_validation)
    monkeypatch.setattr(Version, "read_buckets", spy_on_bucket_reads)
    ingest_batch([(500, "land 3", 2005)])
    assert sorted(validated_seqs) == [103, 500]
    assert max(map(len, scanned_buckets)) == 1


def test_late_row_updates_only_affected_rows_and_duplicates_are_ignored(
    spark, tmp_path
):
    source = str(tmp_path / "input")
    target = str(tmp_path / "live")

    def ingest_batch(years):
        rows = [
            {"row_id": n, "country_name": "Avalon", "year": n, "gdp": float(n)}
            for n in years
        ]
        spark.createDataFrame(rows, WIDE_PANEL).write.mode("append").parquet(source)
        views.start_trend_stream(
            spark.readStream.schema(WIDE_PANEL).parquet(source), target
        ).awaitTermination()

    ingest_batch([year for year in range(20) if year != 8])
    ingest_batch([8])
    assert sorted(
        row.year for row in get_current_snapshot(spark, target)["trend"].collect()
    ) == [8, 9, 10, 11, 12]
    ingest_batch([2, 15, 15])
    assert get_current_snapshot(spark, target)["trend"].isEmpty()
    trend = LiveTables(spark, target).read("trend").orderBy("year").collect()
    assert [row.gdp_ma_5 for row in trend] == [None] * 4 + list(range(2, 18))


def test_late_changes_correct_earlier_batches_and_preserve_ids(
    spark, tmp_path, request
):
    spark.conf.set(MERGE_INTERVAL_SETTING, "2")
    request.addfinalizer(lambda: spark.conf.unset(MERGE_INTERVAL_SETTING))
    seed_row = {
        "id": 5,
        "country_id": 1,
        "year": 2020,
        "country_name": "Avalon",
        "ama_exchange_rate": 2.0,
    }
    tables = {
        name: spark.createDataFrame([seed_row], DECLARED_SCHEMAS[name])
        for name in TABLES
    }
    initial = RelationalStore.published(
        Draft(spark, str(tmp_path / "initial")).publish(tables)
    )
    source = str(tmp_path / "input")
    live = LiveTables(spark, str(tmp_path / "live"))

    def make_create(seq, name, year, **fields):
        return {
            "seq": seq,
            "op": "create",
            "country_name": name,
            "year": year,
            "gdp": float(seq),
        } | fields

    def ingest_batch(*changes):
        rows = [
            change | {"sent_at": datetime.datetime(2024, 3, 1)} for change in changes
        ]
        spark.createDataFrame(rows, RECORD_CHANGES).coalesce(1).write.mode(
            "append"
        ).parquet(source)
        stream = spark.readStream.schema(RECORD_CHANGES).parquet(source)
        stores.start_record_change_stream(
            stream, initial, live.folder
        ).awaitTermination()
        records = (
            RelationalStore.of(live.version().read).flat_records("country_id").collect()
        )
        rejected = {row.seq for row in live.read("rejected").collect()}
        return {(row.country, row.year): row for row in records}, rejected

    first, rejected = ingest_batch(
        make_create(50, "avalon", 2020),
        make_create(40, "Newland", 2020, ama_exchange_rate=3.0),
        make_create(30, "Newland", 2021, currency="c" * 51),
    )
    assert {key: row.gdp for key, row in first.items()} == {
        ("Avalon", 2020): None,
        ("Newland", 2020): 40,
    }
    assert rejected == {30}

    second, _ = ingest_batch(
        {"seq": 45, "op": "delete", "record_id": 5}, make_create(50, "avalon", 2020)
    )
    assert (second["Avalon", 2020].gdp, second["Avalon", 2020].ama_exchange_rate) == (
        50,
        None,
    )
    assert get_current_snapshot(spark, live.folder).notes["merged"]

    third, rejected = ingest_batch(make_create(10, "NEWLAND", 2020))
    assert {key: (row.gdp, row.ama_exchange_rate) for key, row in third.items()} == {
        ("Avalon", 2020): (50, None),
        ("NEWLAND", 2020): (10, None),
        ("NEWLAND", 2021): (30, None),
    }
    assert rejected == set()
    for column in ("record_id", "country_id"):
        assert third["NEWLAND", 2020][column] == first["Newland", 2020][column]
    assert len({row.record_id for row in third.values()} | {5}) == 4


def test_rate_upserts_with_auto_broadcast_disabled(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = run_duckdb_query(sample_dir, streams_sql.STREAM_RATE_UPSERTS)
    assert_same_rows(streams.stream_rate_upserts(session, sample_dir), expected)


def stored(spark, folder, **rows):
    tables = {
        name: spark.createDataFrame(rows.get(name, []), DECLARED_SCHEMAS[name])
        for name in TABLES
    }
    return RelationalStore.published(
        Draft(spark, str(folder / "initial")).publish(tables)
    )


def run_batch(spark, folder, initial, changes):
    """Process record changes as one micro-batch and return the finished query and the live tables."""
    source = str(folder / "input")
    live = LiveTables(spark, str(folder / "live"))
    spark.createDataFrame(changes, RECORD_CHANGES).coalesce(1).write.mode(
        "append"
    ).parquet(source)
    query = stores.start_record_change_stream(
        spark.readStream.schema(RECORD_CHANGES).parquet(source), initial, live.folder
    )
    query.awaitTermination()
    return query, live


def test_record_changes_and_initial_rates_are_read_once(spark, tmp_path):
    seed_row = {"id": 5, "country_id": 1, "year": 2020, "country_name": "Avalon"}
    initial = stored(spark, tmp_path, **dict.fromkeys(TABLES, [seed_row]))
    read_count = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_reads(rates_id):
        read_count.add(1)
        return rates_id

    initial = replace(
        initial,
        exchange_rates=initial.exchange_rates.withColumn("id", count_reads("id")),
    )
    changes = [
        {
            "seq": 1,
            "op": "create",
            "country_name": "Newland",
            "year": 2020,
            "ama_exchange_rate": 3.0,
        },
        {"seq": 2, "op": "update", "record_id": 5, "gdp": 1.0},
        {"seq": 3, "op": "delete"},
    ]
    query, live = run_batch(spark, tmp_path, initial, changes)
    assert (
        sum(batch.numInputRows for batch in query.recentProgress),
        read_count.value,
    ) == (len(changes), 1)
    assert get_current_snapshot(spark, live.folder)["economic_indicators"].count() == 2


def test_record_changes_handle_null_keys_duplicates_and_empty_batch(spark, tmp_path):
    id_years = [(1, 2020), (2, 2021), (2, 2021), (3, None), (4, 2022)]
    facts = [
        {"id": record_id, "country_id": 1, "year": year, "ama_exchange_rate": 2.0}
        for record_id, year in id_years
    ]
    initial = stored(
        spark,
        tmp_path,
        countries=[
            {"country_id": 1, "country_name": "Avalon"},
            {"country_id": 2, "country_name": "AVALON"},
        ],
        economic_indicators=[*facts, {"id": 5, "country_id": 2, "year": 2020}],
        exchange_rates=[facts[0], facts[-1], facts[0] | {"id": 9, "year": 2030}],
    )

    def make_create(seq, name, year, **fields):
        return {
            "seq": seq,
            "op": "create",
            "country_name": name,
            "year": year,
            "gdp": float(seq),
        } | fields

    updates = [
        {"seq": 10 + n, "op": "update", "record_id": n, "gdp": 7.0}
        for n in (1, 3, 5, 8)
    ]
    first = [
        *updates,
        *updates,
        make_create(30, "avalon", 2030, ama_exchange_rate=3.0),
        make_create(31, None, 2020),
    ]
    last = [
        *updates,
        make_create(20, "Avalon", 2030),
        {"seq": 40, "op": "delete", "record_id": 4},
    ]
    for changes in (first, [], last):
        _, live = run_batch(spark, tmp_path, initial, changes)

    records = (
        live.read("economic_indicators")
        .orderBy("id")
        .select("country_id", "year", "gdp")
        .collect()
    )
    assert records == [
        (1, 2020, 7),
        (1, 2021, None),
        (1, 2021, None),
        (1, None, None),
        (2, 2020, 7),
        (1, 2030, 20),
    ]
    assert sorted(
        live.read("exchange_rates").select("id", "ama_exchange_rate").collect()
    ) == [(1, 2), (9, 2)]
    assert live.read("rejected").select("seq", "reason").collect() == [
        (31, "missing_country_name")
    ]


def test_record_changes_can_start_from_an_empty_store(spark, tmp_path):
    change = {
        "seq": 1,
        "op": "create",
        "country_name": "Avalon",
        "year": 2020,
        "ama_exchange_rate": 3.0,
    }
    _, live = run_batch(spark, tmp_path, stored(spark, tmp_path), [change])
    (record,) = (
        RelationalStore.of(live.read).flat_records("country_id", "rates_id").collect()
    )
    assert (record.country, record.ama_exchange_rate) == ("Avalon", 3)
    assert min(record.record_id, record.country_id, record.rates_id) > 0
