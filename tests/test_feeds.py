"""Collections fed to their topics, in one go and over several runs."""

from test_streams import in_parts

from oracle import diff
from tillflow.plans import feeds, sql
from tillflow.streaming.runner import Run, read_batches


def test_hourly_collections_are_echoed_by_their_topics(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert diff(feeds.sales_collections_to_topics(spark, tables), sql.text("sales_collections_to_topics"), tables) is None


def test_changed_documents_are_sent_once(spark, small_dir, tmp_path):
    tables, run = str(tmp_path / "tables"), Run(str(tmp_path / "run"))
    adds = [in_parts(spark, small_dir, tables, name, 3) for name in ("pos_baskets", "pos_payments")]
    for part in range(3):
        for add in adds:
            add()
        if part:
            found = feeds.sales_collections_to_topics(spark, tables, run)
    expected = sql.text("sales_collections_to_topics")
    assert diff(found, expected, small_dir) is None
    sent = read_batches(spark, f"{run.folder}/sales-topics/terminal")
    assert sent.count() == sent.distinct().count()


def test_inserted_baskets_are_fed_once(spark, small_dir, tmp_path):
    tables, run = str(tmp_path / "tables"), Run(str(tmp_path / "run"))
    add, sent = in_parts(spark, small_dir, tables, "pos_baskets", 2), []
    for _ in range(2):
        add()
        sent.append(feeds.collection_feed_to_topic(spark, tables, run).count())
    assert 0 < sent[0] < sent[1] == spark.read.parquet(f"{tables}/pos_baskets.parquet").count()
