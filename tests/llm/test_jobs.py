"""End-to-end CLI test that chains the jobs from web pages to training sequences."""

import shlex

from streamtables.cli import build_parser, run_job
from streamtables.llm import tables
from streamtables.llm.jobs import JOBS
from streamtables.llm.tokens import get_tokenizer_path
from tests.llm.corpora import generate_prose
from tests.support import make_dataframe, collect_sorted_rows


def test_pipeline_runs_end_to_end(spark, tmp_path):
    def run(command):
        arguments = shlex.split(command.replace("@", f"{tmp_path}/"))
        return run_job(spark, build_parser(JOBS).parse_args(arguments))

    texts = [
        generate_prose(0, 90),
        generate_prose(1, 90),
        generate_prose(1, 90),
        generate_prose(3, 90),
        generate_prose(4, 90),
        "Too short.",
    ]
    pages = [
        (n, f"https://{n % 2}.example/", f"<p>{text}") for n, text in enumerate(texts)
    ]
    make_dataframe(spark, pages, tables.PAGES_SCHEMA).write.parquet(f"{tmp_path}/crawl")
    make_dataframe(spark, [(7, texts[3])], tables.BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/items"
    )
    make_dataframe(spark, [(1, 1, 0), (4, 1, 1)], tables.LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels"
    )

    run("archive-pages --source @crawl --archive @warc")
    assert (
        run("fetch-pages --archive @warc --output @pages --where 'page_id > 0'").count()
        == 5
    )
    run("extract-articles --source @pages --output @articles")
    assert run("filter-quality --source @articles --output @good").count() == 4
    assert (
        run("cut-repeats --source @good --output @cut")
        .filter("text = ''")
        .first()
        .doc_id
        == 2
    )
    assert run("drop-near-duplicates --source @good --output @unique").count() == 3
    run("index-words --source @unique --index @index")
    matches = run("search-index --index @index --benchmark @items --output @matches")
    assert collect_sorted_rows(matches) == [(3, 7, 0, 90)]
    assert (
        run("decontaminate --source @unique --benchmark @items --output @clean").count()
        == 2
    )
    assert (
        run("score-toxicity --source @clean --labels @labels --output @scores").count()
        == 2
    )
    run("pseudonymize --source @clean --output @safe")

    tokenizer_args = f"--tokenizer {get_tokenizer_path('byte_bpe_50k.json')} --end-id 0"
    tokenized = run(f"write-tokens --source @safe --output @tokens {tokenizer_args}")
    mixture_args = """--mixture '{"0.example": 0.5}'"""
    packed = run(
        f"pack-sequences --source @safe --output @packed {tokenizer_args} {mixture_args}"
    )
    assert collect_sorted_rows(packed.groupBy().sum("n_tokens")) == collect_sorted_rows(
        tokenized.groupBy().sum("n_tokens")
    )
