import random
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm.language import identify_languages, extract_web_documents
from stallbook.llm.trigrams import TrigramModel
from tests.llm.corpora import SYLLABLES, collect_by_id, generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, declared string, host string"

# Equally unlikely in every language, so the prediction depends on the other signals.
AMBIGUOUS_TEXT = "qx"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [
        (generate_prose(rng, 3000, language), f"{language.upper()}-x")
        for language in SYLLABLES
    ]
    return TrigramModel.fit(
        spark.createDataFrame(
            [*rows, (None, "de"), ("zzz", None)], "text string, lang string"
        )
    )


def run_language_identification(spark, model, rows, **options):
    docs = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )
    return collect_by_id(identify_languages(docs, model, **options))


def test_held_out_text_overrides_incorrect_declared_language(spark, model):
    rng = random.Random(7)
    true_languages = rng.choices(list(SYLLABLES), k=90)
    rows = [
        (generate_prose(rng, 12, language), "en", "example.com")
        for language in true_languages
    ]
    rows += [
        ("Это предложение написано буквами, каких модель не видела", None, None),
        ("1 2", "en", None),
    ]
    predictions = run_language_identification(spark, model, rows, wanted=["de", "en"])
    assert model.languages == ("de", "en", "es", "und")
    assert [(predictions[n].language, predictions[n].accepted) for n in range(90)] == [
        (language, language != "es") for language in true_languages
    ]
    assert (predictions[90].language, predictions[90].accepted) == ("und", False)
    assert (predictions[91].text_language, predictions[91].accepted) == ("und", False)


def test_markup_host_domain_and_suffix_resolve_ambiguous_text(spark, model):
    rng = random.Random(8)
    ambiguous_rows = [
        (AMBIGUOUS_TEXT, "es-MX", None),
        (AMBIGUOUS_TEXT, None, "unseen.de"),
        (AMBIGUOUS_TEXT, None, "unseen.com"),
        (AMBIGUOUS_TEXT, None, "unseen.tienda.com"),
        (AMBIGUOUS_TEXT, None, "berlin.tienda.com"),
    ]
    host_languages = {
        "a.de": "de",
        "a.com": "en",
        "b.com": "en",
        "c.com": "en",
        "d.com": "en",
        "berlin.tienda.com": "de",
    }
    host_languages |= {"tienda.com": "es", "www.tienda.com": "es"}
    labelled_rows = [
        (generate_prose(rng, 20, language), language, host)
        for host, language in host_languages.items()
        for _ in range(1000)
    ]
    predictions = run_language_identification(
        spark, model, ambiguous_rows + labelled_rows
    )
    assert [predictions[doc_id].language for doc_id in range(5)] == [
        "es",
        "de",
        "en",
        "es",
        "de",
    ]


def test_document_is_excluded_from_its_own_host_prior(spark, model):
    with_host, without_host = (
        run_language_identification(spark, model, [("th", None, host)])[0]
        for host in ("a.b.example.org", None)
    )
    assert with_host.confidence == pytest.approx(without_host.confidence)


def test_model_without_languages_rejects_only_text_without_letters(spark):
    model = TrigramModel.fit(
        spark.createDataFrame([("words", None)], "text string, lang string")
    )
    predictions = run_language_identification(
        spark, model, [("some words", "en", None), ("123", "en", None)]
    )
    assert [(predictions[n].language, predictions[n].accepted) for n in range(2)] == [
        ("und", True),
        ("und", False),
    ]


def test_extracts_text_declared_language_and_host_from_pages(spark):
    html = "<HTML class=x LANG='de-AT'><script>a<b</script><nav>menu</nav><!-- <p>no -->Grüß&nbsp;<b>dich<style>p{"
    pages = [
        (1, "HTTPS://user@WWW.Example.AT.:8080/x?y=//z", html),
        (2, None, None),
        (3, "no address", "1 < 2"),
    ]
    rows = collect_by_id(
        extract_web_documents(
            spark.createDataFrame(pages, "page_id long, url string, html string")
        )
    )
    assert (rows[1].text.split(), rows[1].declared, rows[1].host) == (
        ["Grüß", "dich"],
        "de-AT",
        "www.example.at",
    )
    assert [tuple(rows[2]), tuple(rows[3])] == [
        (2, "", None, None),
        (3, "1 < 2", "", ""),
    ]


def test_strips_only_closed_boilerplate_elements_and_decodes_html_entities(spark):
    greeting = "Grüße für dich"
    bodies = [
        f"<nav-bar></nav-bar>{greeting}<nav>menu</nav>",
        f"<footer-links>{greeting}</footer-links><FOOTER class=x><a>legal</a></footer >",
        f"<nav><p>{greeting}",
        "".join(f"&#{ord(char)};" for char in greeting),
        "Gr&uuml;&szlig;e f&#xFC;r &#" + "0" * 5000 + "100;ich",
        "<nav>" * 50_000 + greeting,
    ]
    pages = spark.createDataFrame(
        [(1, None, body) for body in bodies], "page_id long, url string, html string"
    )
    assert [row.text.strip() for row in extract_web_documents(pages).collect()] == [
        greeting
    ] * len(bodies)


def test_fit_learns_every_language_and_raises_above_max_languages(spark):
    codes = list(map("".join, product(string.ascii_lowercase, repeat=2)))[:201]
    rows = [(chr(0x4E00 + i) * 30, code, None) for i, code in enumerate(codes)]
    labelled_df = spark.createDataFrame(
        rows, "text string, lang string, host string"
    ).coalesce(1)
    predictions = run_language_identification(
        spark, TrigramModel.fit(labelled_df), rows
    )
    assert [
        (predictions[doc_id].language, predictions[doc_id].accepted)
        for doc_id in range(201)
    ] == [(c, True) for c in codes]
    with pytest.raises(ValueError, match="max_languages"):
        TrigramModel.fit(labelled_df, max_languages=200)


def test_posteriors_match_per_document_reference(spark, model):
    rng, hosts = random.Random(28), [
        None,
        "de",
        "a.de",
        "b.a.de",
        "x.y.b.a.de",
        "a.com",
    ]
    choices = (
        ["", "th", "ge", "os", "ab", AMBIGUOUS_TEXT],
        [None, "fr", *SYLLABLES],
        hosts,
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(80)]
    texts, declared, hosts = zip(*rows)
    likelihoods = np.exp(model.log_likelihoods(pa.array(texts))[0])
    votes = (
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * np.array(list(map(bool, texts)))[:, None]
    )
    declared_prior = np.column_stack([0.9 * np.eye(3) + 0.1 / 3, np.full(3, 1 / 3)])
    counts = (
        np.array([votes[np.array(declared) == code].sum(axis=0) for code in SYLLABLES])
        + 10 * declared_prior
    )
    declared_likelihoods = dict(zip(SYLLABLES, counts / counts.sum(axis=0)))

    def get_host_suffix(host, n_labels):
        return (host or "").split(".")[::-1][:n_labels] if host else []

    predictions = run_language_identification(spark, model, rows)
    for doc_id, host in enumerate(hosts):
        prior, parent_suffix = np.full(4, 1 / 4), None
        for n_labels in (0, 1, 2, 3, 99):
            if (suffix := get_host_suffix(host, n_labels)) != parent_suffix:
                weights = (
                    votes[
                        [
                            get_host_suffix(other_host, n_labels) == suffix
                            for other_host in hosts
                        ]
                    ].sum(axis=0)
                    - votes[doc_id]
                )
                prior = (weights + 10 * prior) / (weights.sum() + 10)
                parent_suffix = suffix
        joint = (
            likelihoods[doc_id] * prior * declared_likelihoods.get(declared[doc_id], 1)
        )
        assert predictions[doc_id][1:3] == (
            model.languages[joint.argmax()],
            pytest.approx(joint.max() / joint.sum(), 1e-4),
        )
