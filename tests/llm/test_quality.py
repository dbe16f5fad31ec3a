import math
import random
import re
from collections import Counter

import pytest

from flatgauge.frames import create_local_dataframe
from flatgauge.llm import quality, queries
from flatgauge.llm.quality import (
    RULES,
    RiskLimit,
    apply_cutoffs,
    calibrate_cutoffs,
    drop_low_quality,
    add_quality_metrics,
)
from flatgauge.llm.risk import min_required_trials, clopper_pearson_upper_bound
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def compute_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_python_reference_and_base_rule_failures_are_rejected(
    spark, corpus_dir, no_corpus_dir
):
    results = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *compute_quality_counts(text))
        for doc_id, text in read_texts_by_id(corpus_dir).items()
    ]
    assert_same_rows([row[:7] for row in results], expected)
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in results
    )
    assert queries.quality_verdicts(spark, no_corpus_dir).isEmpty()


@pytest.mark.parametrize(("errors", "trials"), [(0, 10), (1, 20), (7, 300), (9, 10)])
def test_binomial_tail_at_upper_bound_equals_significance_level(errors, trials):
    rate = clopper_pearson_upper_bound(errors, trials, 0.01)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(errors + 1)
    )
    assert tail == pytest.approx(0.01, rel=1e-4)


def test_five_percent_bound_requires_59_error_free_trials():
    assert min_required_trials(0.05, 0.05) == 59 and clopper_pearson_upper_bound(
        0, 59, 0.05
    ) < 0.05 < clopper_pearson_upper_bound(0, 58, 0.05)
    assert (
        clopper_pearson_upper_bound(0, 0, 0.05)
        == clopper_pearson_upper_bound(3, 3, 0.05)
        == 1
    )


def test_per_stratum_cutoffs_retain_unseen_good_documents(spark):
    # High-quality code contains symbols, so a cutoff calibrated on prose would reject much of it.
    rng, rows, is_good = random.Random(1), [], {}
    max_symbols = {"prose": 5, "code": 35, "rare": 5, None: 5}
    for doc_id, kind in enumerate(
        rng.choices(list(max_symbols), [80, 16, 2, 2], k=16_000)
    ):
        is_good[doc_id] = rng.random() < 0.6
        symbols = (
            rng.randint(0, max_symbols[kind])
            if is_good[doc_id]
            else rng.randint(20, 100)
        )
        rows.append(
            (
                doc_id,
                " ".join(f"w{doc_id}x{i}" + "#" * (i < symbols) for i in range(100)),
                kind,
            )
        )
    corpus = create_local_dataframe(
        spark, rows, "doc_id long, text string, kind string"
    )
    labels = create_local_dataframe(
        spark,
        [(doc_id, int(is_good[doc_id])) for doc_id in range(0, len(rows), 2)],
        LABELS_SCHEMA,
    )

    cutoffs_df = calibrate_cutoffs(corpus, labels, ["kind"])
    cutoffs = {row.stratum: row for row in cutoffs_df.collect()}
    assert {stratum for stratum, row in cutoffs.items() if row.pooled} == {
        '{"kind":"rare"}',
        "{}",
    }
    for row in cutoffs.values():
        assert (
            row.rejection_bound
            == clopper_pearson_upper_bound(
                row.holdout_rejected, row.holdout_good, (1 - 0.95) / 3
            )
            <= 0.05
        )
    symbols = list(RULES).index("symbols")
    assert (
        cutoffs['{"kind":"prose"}'].cutoffs[symbols]
        < 30
        < cutoffs['{"kind":"code"}'].cutoffs[symbols]
    )

    unseen_df = apply_cutoffs(
        add_quality_metrics(corpus.where("doc_id % 2 = 1")), cutoffs_df, ["kind"]
    ).select("doc_id", "kind", "kept")
    results = unseen_df.toPandas().assign(good=lambda pdf: pdf.doc_id.map(is_good))
    retention = results.groupby(["good", "kind"], dropna=False).kept.mean()
    assert (
        retention[True].min() >= 0.95
        and retention[False].max() < 0.3
        and retention[False, "prose"] < 0.01
    )


def test_only_base_rules_apply_without_usable_labels(spark):
    text, noisy_text = generate_text(1, 50), generate_text(2, 50).replace(" ", "### ")
    df = with_conflicting_columns(
        make_documents_df(
            spark, [text, text, noisy_text, "short", None, text], [1, 1, 2, 1, 3, None]
        )
    )
    labels = create_local_dataframe(
        spark, [(1, 1), (1, 0), (2, None), (None, 0)], LABELS_SCHEMA
    )
    filtered_df = drop_low_quality(df, labels)
    assert filtered_df.columns == df.columns
    expected = [(1, text), (1, text), (2, noisy_text), (None, text)]
    assert_same_rows(
        filtered_df.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in expected],
    )


def test_risk_limit_rejects_zero_false_rejection_rate():
    with pytest.raises(ValueError, match="strictly between"):
        RiskLimit(false_rejection=0)


@pytest.mark.parametrize("broadcast_strata", [0, quality.MAX_BROADCAST_STRATA])
def test_broadcast_and_salted_cutoff_joins_produce_same_results(
    spark, monkeypatch, small_tasks, broadcast_strata
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_STRATA", broadcast_strata)
    # Two of ten words contain a symbol, which equals one stratum's cutoff and exceeds the other two.
    text, expected_kept = "a# b# c d e f g h i j", {
        "en": True,
        "de": False,
        None: False,
        "unlabelled": True,
    }
    symbol_cutoffs = {'{"lang":"en"}': 20, '{"lang":"de"}': 19, "{}": 0}
    cutoff_rows = [
        (stratum, [cutoff] + [100] * (len(RULES) - 1))
        for stratum, cutoff in symbol_cutoffs.items()
    ]
    rows = [
        (doc_id, text, lang)
        for doc_id, lang in enumerate([*expected_kept, *["de"] * 100])
    ]
    corpus = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string, lang string")
    )
    result_df = apply_cutoffs(
        add_quality_metrics(corpus),
        create_local_dataframe(
            spark, cutoff_rows, "stratum string, cutoffs array<long>"
        ),
    )
    assert result_df.columns[: len(corpus.columns)] == corpus.columns
    assert_same_rows(
        result_df.select("doc_id", "kept", "row"),
        [(doc_id, expected_kept[lang], "mine") for doc_id, _, lang in rows],
    )
