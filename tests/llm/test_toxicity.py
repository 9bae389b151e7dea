"""Test toxicity scoring. The insults and their obfuscated variants are synthetic."""

from math import exp

import pytest

from hubwright.llm import queries
from hubwright.llm.lexicon import ENGLISH_LEXICON, Lexicon, normalize_words
from hubwright.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from hubwright.sources.tables import read_table
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import generate_text

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You IDIOTS, you idiot!", {"idiot*": 2}),
        ("1d10t m0r0n $cum 1os3r", {"idiot*": 1, "moron*": 1, "scum": 1, "loser": 1}),
        ("ѕсum mοrοn", {"scum": 1, "moron*": 1}),
        ("ｆｏｏｌ \U0001d41f\U0001d428\U0001d428\U0001d425 fo​ol fóo̶l", {"fool": 4}),
        ("kill\n  yourself", {"kill yourself": 1}),
        ("closer to the dumbbell", {}),
        ("An idiot-proof way against pond scum.", {}),
        ("pond scum, scum", {"scum": 1}),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_phrases(text, expected):
    assert ENGLISH_LEXICON.hits(normalize_words(text)) == expected


def test_scores_are_normalized_by_document_length(corpus):
    lexicon = Lexicon({"grelb": 2.0, "snork*": 0.5})
    texts = [
        "grelb snorkish",
        generate_text(1, 99) + " grelb",
        generate_text(1, 499_999) + " grelb",
    ]
    scores = [
        row[1]
        for row in collect_sorted_tuples(
            score_toxicity(corpus(enumerate(texts)), lexicon)
        )
    ]
    assert scores == pytest.approx([1 - exp(-2.5), 1 - exp(-1), 1 - exp(-0.0002)])


def test_predicts_held_out_labels(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labeled_df = scored_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    confusion_matrix = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            labeled_df.groupBy("toxic", "predicted").count()
        )
    }
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0)
    )
    assert confusion_matrix.get((0, 1), 0) < 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_are_excluded_from_training(spark, corpus, frame, tmp_path):
    documents = corpus((n, "grelb") for n in range(60))
    labels = frame(LABELS_SCHEMA, *((n, 1) for n in range(60))).filter(
        "crc32(string(doc_id)) % 3 = 1"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert not queries.learn_lexicon_from_labels(documents, str(tmp_path)).hits(
        normalize_words("grelb")
    )


def test_learns_toxic_stems_but_not_cooccurring_words(corpus, frame):
    toxic = [
        f"{generate_text(n, 40, 50)} snork{suffix} snorky"
        for n, suffix in enumerate("abcdefgh" * 3)
    ]
    duplicates = [f"{generate_text(99, 40)} snorka snorkb"] * 30
    clean = [f"{generate_text(n, 40, 50)} dumb" for n in range(100, 300)]
    texts = [*toxic, *duplicates, *clean]
    labels = [(n, int(text not in clean)) for n, text in enumerate(texts)]
    labels += [(0, 0), (100, None), (None, 1), (999, 1)]
    lexicon = learn_lexicon(corpus(enumerate(texts)), frame(LABELS_SCHEMA, *labels))
    eval_df = corpus(
        enumerate(["snorkz snorkw", generate_text(99, 3), "dumb dumb dumb"])
    )
    assert collect_sorted_tuples(drop_toxic(eval_df, lexicon), "doc_id") == [(1,), (2,)]


def test_handles_edge_case_rows_and_empty_labels(corpus, frame, odd_rows):
    lexicon = learn_lexicon(corpus([]), frame(LABELS_SCHEMA))
    scores = collect_sorted_tuples(
        score_toxicity(corpus([*odd_rows, (50, "Kill yourself")]), lexicon), "score"
    )
    assert scores == [(0.0,)] * len(odd_rows) + [(pytest.approx(1 - exp(-2.5)),)]
    assert score_toxicity(corpus([])).isEmpty()
    assert collect_sorted_tuples(
        score_toxicity(corpus([(1, "idiot")]), Lexicon({}))
    ) == [(1, 0.0, [])]
