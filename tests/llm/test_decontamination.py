import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import decontamination
from stallbook.llm.decontamination import distances_within, find_leaks
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_prose


def reference_edit_distance(item, text):
    code_points = np.array(list(map(ord, text)), int)
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in item:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def normalize_text(text):
    return re.sub(r"\W+", " ", f" {text.lower()} ")


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def find_leaks_locally(items, texts):
    matcher = decontamination._Matcher(
        pa.table({"item_id": range(len(items)), "text": items}), 0.05, 0.95, seed=0
    )
    return sorted(matcher.leaks(pa.array(texts)))


@given(
    st.lists(st.text("abé", min_size=1, max_size=80), max_size=5),
    st.text("abé", max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(items, text):
    assert distances_within(items, text).tolist() == [
        reference_edit_distance(item, text) for item in items
    ]


@settings(deadline=None, max_examples=10)
@given(st.integers(0, 10**6))
def test_finds_all_copies_of_short_items_across_lane_boundaries(seed):
    rng = random.Random(seed)
    items = [
        normalize_text(generate_prose(rng, 30))[1 : 1 + size].strip()
        for size in (1, 2, 3, 5, 8, 13, 19, 21, 39, 41, 55)
    ]
    texts = []
    for item in items:
        mutated = list(item)
        for _ in range(len(item) // 20):
            mutated[rng.randrange(len(mutated))] = rng.choice(["", "x"])
        texts.append(
            "".join([*rng.choices("bcfjkqvz", k=rng.randrange(1995, 2055)), *mutated])
        )
    pairs = [
        (doc_id, item_id, item, normalize_text(text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    distances = [
        (doc_id, item_id, reference_edit_distance(item, text[1900:]), len(item))
        for doc_id, item_id, item, text in pairs
    ]
    assert find_leaks_locally(items, texts) == [
        row for row in distances if row[2] <= row[3] // 20
    ]


def test_shared_preamble_alone_does_not_trigger_verification(monkeypatch):
    rng, verified = random.Random(27), []
    preamble = (
        "Read the following question carefully and choose the single best answer."
    )
    items = [f"{preamble} {generate_prose(rng, 30)}" for _ in range(400)]
    texts = [
        f"{generate_prose(rng, 150)} {snippet} {generate_prose(rng, 150)}"
        for snippet in [items[7][:-3], *[preamble] * 20]
    ]
    monkeypatch.setattr(
        decontamination,
        "distances_within",
        lambda candidates, text: verified.extend(candidates)
        or distances_within(candidates, text),
    )
    assert [row[:2] for row in find_leaks_locally(items, texts)] == [(0, 7)] and len(
        verified
    ) <= 2


def test_high_recall_and_no_false_positives_at_max_edit_distance(spark):
    rng = random.Random(4)
    items = [
        normalize_text(
            generate_prose(rng, rng.randrange(5, 70), rng.choice(["de", "en"]))
        ).strip()
        for _ in range(50)
    ]
    texts = []
    for item in items * 8:
        mutated = list(item)
        for _ in range(len(item) // 20 + rng.choice([0, 0, 0, 6])):
            position = rng.randrange(len(mutated))
            mutated[position : position + 1] = rng.choice(
                [[], ["x"], ["x", mutated[position]]]
            )
        texts.append(
            f"{generate_prose(rng, rng.randrange(400))} {''.join(mutated)} {generate_prose(rng, rng.randrange(9))}"
        )
    injected_leaks = [
        (doc_id, doc_id % 50, items[doc_id % 50], text)
        for doc_id, text in enumerate(texts)
    ]
    distances = {
        (
            doc_id,
            item_id,
            reference_edit_distance(item, normalize_text(text)),
            len(item),
        )
        for doc_id, item_id, item, text in injected_leaks
    }
    expected = {row for row in distances if row[2] <= row[3] // 20}

    clean_texts = [generate_prose(rng, 300) for _ in range(100)]
    actual = set(
        find_leaks(
            make_documents(spark, texts + clean_texts), make_benchmark(spark, items)
        ).collect()
    )
    assert len(expected) > 250
    assert actual <= expected and len(actual) >= 0.9 * len(expected)
    assert {row for row in expected if row[3] < 56} <= actual


def test_verbatim_copies_are_found_at_every_offset_and_in_every_block(spark):
    rng = random.Random(5)
    items = [generate_prose(rng, n_words, "es") for n_words in (6, 12, 25, 50, 300)]
    filler = generate_prose(rng, 400)
    texts = [
        f"{filler[:size]} {item}"
        for size in [0, *range(1950, 2150, 5)]
        for item in items
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, items), block_chars=1000
    )
    assert sorted(row[:3] for row in leaks_df.collect()) == [
        (doc_id, doc_id % 5, 0) for doc_id in range(len(texts))
    ]


def test_ignores_case_and_punctuation_and_handles_edge_case_items(spark):
    item = "Which of the following rivers does not flow into the Mediterranean Sea?"
    question = "世界上最长的河流是哪一条它流经哪些国"
    formula = "(a+b)*(c-d)/(e^2) == [x] + {y} ???"
    texts = [
        item.upper().replace(" ", ",\n"),
        item[:40],
        "yes, it does",
        f"请问{question}家 {formula}",
        *EDGE_CASE_TEXTS,
    ]
    items = make_benchmark(
        spark, [item, item, "yes", question, formula, "?!" * 30, *EDGE_CASE_TEXTS[:4]]
    )
    assert sorted(
        find_leaks(make_documents(spark, texts), items.union(items)).collect()
    ) == [
        (0, 0, 0, 70),
        (0, 1, 0, 70),
        (2, 2, 0, 3),
        (3, 3, 0, 18),
        (3, 4, 0, 15),
    ]
    assert find_leaks(make_documents(spark, texts), items.limit(0)).collect() == []


def test_finds_very_long_item_with_null_id(spark):
    item = normalize_text(generate_prose(random.Random(6), 3000)).strip()
    items = spark.createDataFrame([(None, item)], "item_id long, text string")
    docs = make_documents(
        spark, [item[:9000], f"before {item[:9000]}x{item[9000:]} after"]
    )
    assert find_leaks(docs, items).collect() == [(1, None, 1, len(item))]
