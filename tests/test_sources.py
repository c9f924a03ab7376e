"""Live-source readers build the columns the jobs expect (no connection is made)."""

import pytest

from logweave.sources import live


def test_socket_and_sequence_readers_have_job_columns(spark):
    sock = live.read_socket_lines(spark, "localhost", 9999)
    assert sock.isStreaming and sock.columns == ["arrival_ts", "value"]
    seq = live.sequence_stream(spark)
    assert seq.isStreaming and seq.columns == ["value", "ts"]
    par = live.parallel_sequence_stream(spark, copies=3)
    assert par.columns == ["value", "ts", "copy"]


def test_streams_read_a_table_stored_as_a_folder(spark, data_root, tmp_path):
    from logweave.plans.words import windowed_word_count
    from logweave.streaming.words import windowed_word_count_stream

    lines = spark.read.parquet(f"{data_root}/sf0.001/socket_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "socket_lines.parquet"))
    streamed = windowed_word_count_stream(spark, str(tmp_path)).collect()
    assert streamed and sorted(map(tuple, streamed)) == sorted(map(tuple, windowed_word_count(spark, str(tmp_path)).collect()))


def test_a_closed_work_folder_is_not_resumed(spark, tmp_path):
    from logweave.streaming.runner import EndOfInput

    EndOfInput(spark, str(tmp_path / "end"), "value string", ("end",)).close()
    with pytest.raises(ValueError, match="closed"):
        EndOfInput(spark, str(tmp_path / "end"), "value string", ("end",))
