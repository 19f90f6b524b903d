import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import avg, col

from obsgrid.llm import queries
from obsgrid.llm.arrays import flatten_binary
from obsgrid.llm.language_id import (
    count_phrases,
    fit_languages,
    identify_languages,
    build_suffix_automaton,
)
from obsgrid.sources.tables import load_table
from tests.compare import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_rows,
    generate_text,
    check_and_collect_rows,
    add_colliding_columns,
)


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    start = num_phrases = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        start, num_phrases = stop, num_phrases + 1
    return num_phrases


def test_phrase_counts_match_greedy_parse(chance):
    samples = [generate_text(chance, 400, lang).encode() for lang in SYLLABLES] + [
        b"aaaaaaa"
    ]
    texts = [
        generate_text(chance, num_words, lang).encode()
        for num_words in (1, 70, 900)
        for lang in SYLLABLES
    ]
    texts += [b"", samples[0] * 2, b"a" * 3_000, b"?" * 512, b"", b"a" * 1_024]
    phrase_counts = count_phrases(
        *flatten_binary(pa.array(texts)), list(map(build_suffix_automaton, samples))
    )
    assert phrase_counts.tolist() == [
        [count_greedy_phrases(text, sample) for text in texts] for sample in samples
    ]


def test_prediction_score_and_entropy_match_reference(spark, chance):
    def normalize(text: str) -> bytes:
        return regex.sub(r"[^\p{L}\p{M}]+", " ", text.lower()).lstrip().encode()

    training_texts = {
        lang: generate_text(chance, num_words, lang)
        for lang, num_words in zip(SYLLABLES, (3_000, 900, 40))
    }
    training_texts["it"] = "Ciao"
    samples = {lang: normalize(training_texts[lang]) for lang in sorted(training_texts)}
    min_cost = math.log2(max(map(len, samples.values()))) - 2
    phrase_costs = {
        lang: max(math.log2(len(sample)), min_cost) for lang, sample in samples.items()
    }
    texts = [
        generate_text(chance, num_words, lang)
        for num_words in (1, 2, 150)
        for lang in SYLLABLES
    ] + ["Ciao!", "天気 er"]

    def predict(text: bytes) -> tuple:
        bits = {}
        for lang, sample in samples.items():
            num_unseen = sum(byte not in sample for byte in text)
            bits[lang] = (
                count_greedy_phrases(text, sample) - num_unseen
            ) * phrase_costs[lang] + 24 * num_unseen
        best_lang = min(bits, key=bits.get)
        normalizer = sum(
            2 ** ((bits[best_lang] - lang_bits) / np.mean(list(phrase_costs.values())))
            for lang_bits in bits.values()
        )
        return best_lang, 1 / normalizer, bits[best_lang] / len(text)

    automata = fit_languages(
        documents(
            spark, [(1, text, lang) for lang, text in training_texts.items()], "lang"
        )
    )
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), automata
    ).drop("text", "is_known")
    assert_rows(
        predictions_df,
        [(doc_id, *predict(normalize(text))) for doc_id, text in enumerate(texts)],
    )


def test_handles_edge_case_rows(spark, chance):
    training_rows = [
        (doc_id, generate_text(chance, 80, lang), lang)
        for doc_id in range(9)
        for lang in SYLLABLES
    ]
    training_rows += [
        (None, None, "xx"),
        (1, "123", "yy"),
        (2, generate_text(chance, 50, "de"), None),
        *training_rows[:1] * 50,
    ]
    automata = fit_languages(
        add_colliding_columns(documents(spark, training_rows, "lang"))
    )
    assert automata.keys() == SYLLABLES.keys()

    rows = [
        (1, generate_text(chance, 12, lang).upper(), lang) for lang in SYLLABLES
    ] * 2
    rows += [(None, generate_text(chance, 200, "ru") * 3_000, "ru")]
    rows += [(2, None, "und"), (3, "", "und"), (4, "1 — 2", "und")]
    docs_df = add_colliding_columns(documents(spark, rows, "truth"), "score")
    actual = check_and_collect_rows(
        identify_languages(docs_df, automata).drop("text"),
        "doc_id",
        "truth",
        "lang_pred",
        "score",
    )
    assert [row[:3] for row in actual] == sort_rows(
        (doc_id, lang, lang) for doc_id, _, lang in rows
    )
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1 for *_, lang, score in actual
    )


def test_ties_break_alphabetically_and_sample_size_is_capped(spark, chance):
    text = generate_text(chance, 300)
    docs_df = documents(spark, [(1, text, "b"), (2, text, "a")], "lang")
    automata = fit_languages(docs_df, specimen_bytes=100)
    assert automata["a"].size == 100 and np.array_equal(
        automata["a"].targets, automata["b"].targets
    )
    assert set(
        identify_languages(docs_df, automata).select("lang_pred", "score").collect()
    ) == {("a", 0.5)}
    assert identify_languages(docs_df.limit(0), automata).isEmpty()
    with pytest.raises(ValueError, match="too long for 2 languages"):
        fit_languages(docs_df, specimen_bytes=1 << 25)
    assert len(fit_languages(docs_df, specimen_bytes=1 << 25, total_bytes=1 << 26)) == 2


def test_predicts_undetermined_without_training_data(spark, no_docs):
    predictions_df = identify_languages(
        documents(spark, [(1, "text")]), fit_languages(no_docs)
    )
    assert predictions_df.collect() == [(1, "text", "und", 0.0, None, False)]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        load_table(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    assert predictions_df.filter("held_out").agg(avg(is_correct)).first()[0] > 0.98
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in predictions_df.collect()
    )


def test_accuracy_is_robust_to_rare_or_mislabelled_languages(spark, sample_dir):
    docs_df = load_table(spark, sample_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    english_text = (
        docs_df.filter(
            "lang = 'en' and doc_id % 5 > 0 and length(text) between 3000 and 5000"
        )
        .first()
        .text
    )
    outliers_df = documents(
        spark, [(None, "Ciao", "it"), (None, english_text, "xx")], "lang"
    )
    predictions_df = identify_languages(
        docs_df, fit_languages(docs_df.filter("doc_id % 5 > 0").union(outliers_df))
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    assert (
        predictions_df.filter("doc_id % 5 = 0").agg(avg(is_correct)).first()[0] > 0.98
    )
