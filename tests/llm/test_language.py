"""The two languages, pages and URLs in these tests are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from starload.llm import markup
from starload.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from starload.llm.queries import page_languages
from tests.building import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_edge_case_docs,
    read_table_rows,
)

SYLLABLES = {"de": ["ka", "rum", "tik", "nor"], "fr": ["lé", "sou", "mia", "pel"]}
# A word that is equally frequent in both languages.
SHARED_WORD = "hotel"
PAGES_SCHEMA = "doc_id BIGINT, text STRING, declared STRING, url STRING"


def make_text(language: str, seed: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(30)]
    return " ".join([*words, SHARED_WORD])


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (language, make_text(language, seed))
        for language in SYLLABLES
        for seed in range(40)
    ]
    examples += [(None, "unlabelled"), ("de", None)]
    return train_language_model(make_df(spark, "lang STRING, text STRING", examples))


@pytest.fixture
def identify(spark, model):
    def run(*pages):
        pages_df = make_df(
            spark, PAGES_SCHEMA, [(n, *page) for n, page in enumerate(pages)]
        )
        hint_columns = {"declared": F.col("declared"), "address": F.col("url")}
        return collect_by_id(identify_languages(pages_df, model, **hint_columns))

    return run


def test_ambiguous_text_is_resolved_by_markup_host_domain_or_suffix(
    identify, as_if_large
):
    expected = {
        ("fr", None): "fr",
        ("de", None): "de",
        (None, "http://a.example.org/x"): "fr",
        (None, "http://b.example.org/x"): "de",
        (None, "http://new.example.com"): "fr",
        (None, "http://new.example.net"): "de",
        (None, "http://example.fr"): "fr",
        (None, "http://example.at"): "de",
    }
    sites = {
        "a.example.org": "fr",
        "b.example.org": "de",
        "example.com": "fr",
        "example.net": "de",
    }
    site_pages = [
        (make_text(sites[host], n), None, f"http://{host}")
        for host in sites
        for n in range(30)
    ]
    predictions = identify(*((SHARED_WORD, *hints) for hints in expected), *site_pages)
    assert [predictions[n].language for n in range(len(expected))] == list(
        expected.values()
    )
    assert all(0.75 < predictions[n].confidence < 1 for n in range(len(expected)))


def test_long_text_overrides_hints_and_unreliable_declaration_is_downweighted(identify):
    mislabelled = [
        (make_text("de", n), "fr", f"http://site{n}.test") for n in range(100)
    ]
    correctly_labelled = [
        (make_text("fr", n), "fr", f"http://place{n}.test") for n in range(100)
    ]
    predictions = identify(
        (make_text("de", 0), "fr", "http://example.fr"),
        (SHARED_WORD, "fr", None),
        ("совсем другой язык, которого никто не учил", "de", "http://example.de"),
        *mislabelled,
        *correctly_labelled,
    )
    assert (predictions[0].language, predictions[0].confidence) == ("de", 1.0)
    assert predictions[1].confidence < 0.6
    assert predictions[2].language == "und"


@pytest.mark.parametrize(
    ("html", "declared", "words"),
    [
        (
            '<HTML dir=x LANG="pt-BR"><p>a&nbsp;b < c<!-- <p>no --></p>',
            "pt",
            ["a", "b", "<", "c"],
        ),
        (
            "<html xml:lang='de'><script>'</p>no'</script><nav>no</nav>a<style>no",
            "de",
            ["a"],
        ),
        ('<html><meta content="fr_FR" property="og:locale">a<p lang="es"', "fr", ["a"]),
        ('<html lang="english">', None, []),
    ],
)
def test_extracts_declared_language_and_visible_text(spark, html, declared, words):
    html_col = F.lit(html)
    row = (
        spark.range(1)
        .select(markup.declared_language(html_col), markup.visible_text(html_col))
        .first()
    )
    assert (row[0], row[1].split()) == (declared, words)


def test_parses_host_domain_and_suffix_from_url(spark):
    expected = {
        "HTTPS://me@A.b.Example.co.uk:80/x.de": (
            "a.b.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "www.example.org.?q=1": ("www.example.org", "example.org", "org"),
        "src7": ("src7", "src7", ""),
        None: ("", "", ""),
    }
    host = markup.host_of(F.col("url"))
    urls = make_df(spark, "url STRING", zip(expected))
    rows = urls.select(
        "url", host, markup.domain_of(host), markup.suffix_of(host)
    ).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_handles_edge_case_rows_and_keeps_only_known_languages(spark, model):
    text_override = F.when(F.col("doc_id") == 8, make_text("de", 1)).when(
        F.isnull("doc_id"), make_text("fr", 1)
    )
    docs = make_edge_case_docs(spark).withColumn(
        "text", F.coalesce(text_override, "text")
    )
    predictions = identify_languages(docs, model, keep=["doc_id", "language", "score"])
    assert (
        predictions.count() == len(EDGE_CASE_ROWS)
        and values(predictions, "score")[0] == "clash"
    )
    assert (
        values(predictions.where("doc_id <= 4"), "language", "confidence")
        == [("und", 0.0)] * 4
    )

    filtered = filter_by_language(docs, model, address="host")
    assert filtered.columns == docs.columns and values(filtered, "doc_id") == [
        None,
        8,
        8,
    ]
    assert values(
        filter_by_language(docs, model, "host", languages=["fr"]), "doc_id"
    ) == [None]


def test_language_is_undetermined_without_training_data(spark):
    untrained = train_language_model(make_df(spark, "lang STRING, text STRING", []))
    assert set(
        values(identify_languages(make_edge_case_docs(spark), untrained), "language")
    ) == {"und"}


def test_accuracy_on_held_out_documents_and_sample_pages(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet").dropna()
    trained = train_language_model(docs.where("doc_id % 2 = 0"))
    predictions = identify_languages(
        docs.where("doc_id % 2 = 1"), trained, keep=["lang"]
    )
    assert predictions.where("lang = language").count() >= 0.99 * predictions.count()

    languages = collect_by_id(page_languages(spark, sample), "page_id")
    pages = [
        page
        for page in read_table_rows(sample, "pages")
        if page["url"] and page["html"]
    ]
    url_languages = {
        page["page_id"]: re.search("/(..)/", page["url"])[1] for page in pages
    }
    assert sum(
        languages[n].language == url_languages[n] for n in url_languages
    ) >= 0.98 * len(pages)
