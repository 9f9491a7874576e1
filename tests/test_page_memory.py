"""HTML parsing keeps Python memory usage low regardless of page count or size.

All pages in these tests are synthetic.
"""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from bolsamart.sources.html_table import read_first_tables, stream_first_tables
from bolsamart.streaming.feeds import PageLanding
from tests.support import (
    make_fetch,
    html_table,
    make_inputs,
    jan,
    to_sorted_tuples,
    measure_peak_memory,
)


def test_large_table_is_not_materialized_as_python_objects():
    rows = [[str(i), *["12,34"] * 20] for i in range(10_000)]
    pages = pa.array([html_table(*rows), None, html_table(*[[" a<br>b "]] * 1200)])
    tables, peak_bytes = measure_peak_memory(lambda: read_first_tables(pages))
    assert tables.to_pylist() == [rows, None, [["ab"]] * 1200]
    assert peak_bytes < 2 * pages.nbytes


def test_parsed_tables_are_yielded_in_chunks():
    pages = pa.array([html_table([str(i)]) for i in range(500)])
    chunks = list(stream_first_tables(iter([pages, pages[:0], pages[:1]])))
    assert list(map(len, chunks)) == [200, 200, 100, 1]
    assert pa.concat_arrays(chunks).to_pylist() == [
        [[str(i)]] for i in [*range(500), 0]
    ]


def test_page_stream_limits_arrow_batch_size(spark, tmp_path, warehouse):
    batch_size_udf = arrow_udf(
        lambda pages: pa.array([len(pages)] * len(pages)), "bigint"
    )
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    max_batch_sizes = []

    class PageLandingSpy(PageLanding):
        def _parse(self, batch):
            max_batch_sizes.extend(
                batch.coalesce(1).agg(F.max(batch_size_udf("html"))).first()
            )
            return super()._parse(batch)

    html = html_table(["Papel"], ["A"]) + " " * 2**20
    original_limit = spark.conf.get(conf_key)
    pages = [make_fetch(fetch_id, jan(2), html=html) for fetch_id in range(12)]
    landed_df = PageLandingSpy(
        make_inputs(spark, tmp_path, fundamentals_pages=pages), warehouse
    ).catch_up()
    assert to_sorted_tuples(landed_df, "fetch_id", "row_count") == [(11, 1)]
    assert max_batch_sizes == [4]
    assert spark.conf.get(conf_key) == original_limit
