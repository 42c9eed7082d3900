import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    write_corpus,
)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    near_duplicates = [
        apply_random_edits(generate_text(1, 200), n_edits, seed=n_edits)
        for n_edits in (0, 0, 1, 3, 9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        f"{generate_text(2, 40)} {generate_text(3, 30)}",
    ]
    pages = [
        None,
        "",
        "é" * 499 + "x",
        "é" * 499 + "x",
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "WARC/1.1\r\n\r\n",
    ]
    urls = [
        None,
        "",
        "plain",
        "http://a.example.com/en/1",
        "://",
        "HTTP://WWW.Example.COM/en/",
        "x://net/fr/",
        "a\nb",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[(50 * (i - 2), text) for i, text in enumerate(texts)],
        benchmark=[
            (1, generate_text(3, 30)),
            (1, generate_text(3, 30)),
            (2, None),
            (None, ""),
        ],
        labels=[(0, 1), (50, 0), (100, None), (150, 0), (200, 0), (7, 1)],
        pages=[
            (page_id, url, html) for page_id, (url, html) in enumerate(zip(urls, pages))
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
