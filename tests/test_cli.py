"""The streaming command line, drained over the small tables."""

from kestrel import cli
from kestrel.sources.tables import read_table
from kestrel.streaming import event_table, quotes
from kestrel.streaming.batch_tables import read_updates


def test_consume_and_resume(spark, small_tables_dir, tmp_path):
    cli.main(["consume-log", "--table", small_tables_dir, "log_messages", "--work", str(tmp_path / "c"),
              "--drain"])
    out = spark.read.parquet(str(tmp_path / "c" / "out"))
    distinct = read_table(spark, small_tables_dir, "log_messages").dropDuplicates(["topic", "partition", "offset"])
    assert out.count() == distinct.count()
    cli.main(["resume-log", "--table", small_tables_dir, "log_messages", "--work", str(tmp_path / "r"),
              "--consumer", "c1", "--drain"])
    saves = spark.read.parquet(str(tmp_path / "r" / "store" / "saves"))
    assert saves.select("topic", "partition").distinct().count() == distinct.select("topic", "partition").distinct().count()


def test_socket_words_and_ship(spark, small_tables_dir, tmp_path):
    cli.main(["socket-words", "--table", small_tables_dir, "socket_lines", "--work", str(tmp_path / "s"),
              "--drain"])
    counts = read_updates(spark, str(tmp_path / "s" / "counts"), ["window_start", "word"])
    assert counts.count() > 0
    logs = tmp_path / "logs"
    logs.mkdir()
    # made-up log lines for the test
    (logs / "a.log").write_text('{"a": 1}\nnot json\n')
    cli.main(["ship-log", "--log-folder", str(logs), "--work", str(tmp_path / "j"), "--drain"])
    assert spark.read.json(str(tmp_path / "j" / "events")).count() == 2


def test_compact_command(spark, small_tables_dir, tmp_path, capsys):
    from kestrel.streaming.windows import current_counts
    work = tmp_path / "s"
    cli.main(["socket-words", "--table", small_tables_dir, "socket_lines", "--work", str(work), "--drain"])
    before = sorted(current_counts(spark, str(work / "counts"), ["window_start", "word"]).collect())
    cli.main(["compact", "--updates", str(work / "counts"), "--keys", "window_start,word"])
    assert "nothing new" in capsys.readouterr().out      # one batch only: it is the newest, left out
    assert sorted(current_counts(spark, str(work / "counts"), ["window_start", "word"]).collect()) == before


def test_archive_replay_and_count_commands(spark, small_tables_dir, tmp_path, capfd):
    cli.main(["archive-posts", "--table", small_tables_dir, "social_posts", "--work", str(tmp_path / "a"), "--drain"])
    assert "record_archive" in capfd.readouterr().out
    kept = read_table(spark, small_tables_dir, "social_posts").where("lang = 'es' AND text LIKE '%#%'").count()
    assert spark.read.parquet(str(tmp_path / "a" / "archives" / "record_archive")).count() == kept
    log = ["--table", small_tables_dir, "log_messages", "--drain"]
    cli.main(["replay-log", *log, "--starts", "orders=100", "--work", str(tmp_path / "r")])
    replayed = spark.read.parquet(str(tmp_path / "r" / "out"))
    assert replayed.select("topic").distinct().collect() == [("orders",)] and replayed.where("offset < 100").isEmpty()
    for run in ("1", "2"):
        cli.main(["resume-count", *log, "--store", str(tmp_path / "s"), "--work", str(tmp_path / run)])
    assert not spark.read.parquet(str(tmp_path / "1" / "out")).isEmpty()
    assert spark.read.parquet(str(tmp_path / "2" / "out")).isEmpty()


def test_state_bounds_reach_the_jobs(spark, small_tables_dir, tmp_path):
    posts = ["--table", small_tables_dir, "social_posts", "--drain", "--dedupe-within", "30 days"]
    cli.main(["dedup-posts", *posts, "--work", str(tmp_path / "d")])
    distinct = read_table(spark, small_tables_dir, "social_posts").select("post_id").distinct().count()
    assert spark.read.parquet(str(tmp_path / "d" / "posts")).count() == distinct


def test_log_table_and_quote_commands(spark, small_tables_dir, tmp_path, capfd):
    log = ["--table", small_tables_dir, "log_messages", "--drain"]
    cli.main(["visits", *log, "--work", str(tmp_path / "v")])
    assert "last_view_at" in capfd.readouterr().out
    cli.main(["profiles", *log, "--work", str(tmp_path / "p")])
    assert "updated_at" in capfd.readouterr().out
    cli.main(["load-events", *log, "--work", str(tmp_path / "e")])
    assert event_table.loaded_events(spark, str(tmp_path / "e" / "events")).count() > 0
    cli.main(["join-quotes", "--table", small_tables_dir, "social_posts", "--drain", "--work", str(tmp_path / "q")])
    quoting = read_table(spark, small_tables_dir, "social_posts").where("quoted_status.id is not null").select("post_id").distinct().count()
    assert quotes.joined_quotes(spark, str(tmp_path / "q" / "quotes"), str(tmp_path / "q" / "checkpoint")).count() == quoting
