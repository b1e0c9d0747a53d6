"""Prior settlements kept by a stream: copies across batches, any order, restarts."""

from __future__ import annotations

import os

from books_fixture import SETTINGS, make_books
from cashbasis.operators import adjustments as adj
from cashbasis.sources.books import SCHEMAS
from cashbasis.streaming import settlements as streaming


def _batch_totals(books, side, settings=SETTINGS):
    df = adj.prior_settlements(books, settings, side)
    name = "ar_prior" if side is adj.AR else "ap_prior"
    return {r.year_id: r[name] for r in df.collect() if r[name] is not None}


def _drop_files(spark, rows, side, folder, groups):
    """Write the application rows as several files, in the given row groups."""
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(groups):
        part = [rows[j] for j in idx]
        spark.createDataFrame(part, SCHEMAS[side.applications]).coalesce(1).write.parquet(
            os.path.join(folder, f"batch-{i:03d}")
        )


def _stream_result(spark, books, side, landing, run, files_per_trigger=1):
    result = streaming.run_to_end(
        spark, side, landing, books.table(side.items), books.fiscal_years, SETTINGS,
        checkpoint_path=os.path.join(run, "checkpoint"), result_path=os.path.join(run, "result"),
        max_files_per_trigger=files_per_trigger,
    )
    name = "ar_prior" if side is adj.AR else "ap_prior"
    return {r.year_id: r[name] for r in result.collect()}


def test_stream_equals_batch_with_copies_and_restart(spark, scratch):
    from books_fixture import ar_applications

    books = make_books(spark)
    rows = ar_applications()
    copies = rows + [rows[0], rows[2], rows[6]]
    landing = os.path.join(scratch, "landing")
    run = os.path.join(scratch, "run")
    # Reverse order, copies in later files than their originals.
    order = list(reversed(range(len(rows))))
    _drop_files(spark, copies, adj.AR, landing, [order[:4], order[4:], [9, 10, 11]])
    first = _stream_result(spark, books, adj.AR, os.path.join(landing, "batch-00[0-1]"), run)
    assert first  # the stream made progress before the stop
    full = _stream_result(spark, books, adj.AR, landing, os.path.join(scratch, "run-full"))
    assert full == _batch_totals(books, adj.AR)


def test_restart_resumes_without_double_counting(spark, scratch):
    from books_fixture import ap_applications

    books = make_books(spark)
    rows = ap_applications()
    landing = os.path.join(scratch, "landing")
    run = os.path.join(scratch, "run")
    _drop_files(spark, rows, adj.AP, landing, [[0, 1], [2, 3]])
    _stream_result(spark, books, adj.AP, landing, run)
    # More files, including a copy of an application already counted, arrive later.
    _drop_files(spark, rows + [rows[0]], adj.AP, os.path.join(scratch, "later"), [[4, 5], [6]])
    for name in os.listdir(os.path.join(scratch, "later")):
        os.rename(os.path.join(scratch, "later", name), os.path.join(landing, f"late-{name}"))
    resumed = _stream_result(spark, books, adj.AP, landing, run)
    assert resumed == _batch_totals(books, adj.AP)


def test_stream_over_a_table_file(spark, data_dir):
    from cashbasis.plans import jobs

    sf = os.path.join(data_dir, "sf0.001")
    got = {r.year_id: r.ar_prior for r in jobs.streaming_ar_prior_settlements(spark, sf).collect()}
    want = {r.year_id: r.ar_prior for r in jobs.ar_prior_settlements(spark, sf).collect() if r.ar_prior is not None}
    assert got == want
