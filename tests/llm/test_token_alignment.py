import os
from bisect import bisect_left
from collections import Counter

import pytest

from riskframe.llm import token_alignment

# Made-up texts: several scripts, split characters, odd white space, names of special tokens, a mark that stands for a space.
TEXTS = ["the quick brown fox", "", None, " ", "  two  spaces ", "line\nbreak \n\n end\n", "tab\t x", "héllo 日本語 \U0001F600\U0001F9D1 नमस्ते",
         "a<|endoftext|>b </s> <s> <0x41>", "x▁y", "no  break   space", "\x00 nul \x1c x", "the quick brown fox", "1234567 3.14159 ((x))==[y]", "word " * 3000]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def plain(folder, texts):
    """Whole texts, token by token and pair by pair."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(f"{folder}/{token_alignment.BYTE_TOKENIZER}")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECE_TOKENIZER}")
    alphabet, rows, n = token_alignment.byte_level_alphabet(), [], Counter()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        tokens = ([bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]],
                  [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
            rows.append(((0, 0, 0), "", []))
            continue
        ends = [[len(b"".join(t[:i + 1])) for i in range(len(t))] if len(t) < 100 else list(_ends(t)) for t in tokens]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in cuts]
        for side in (0, 1):
            for i, end in zip(ids[side], ends[side]):
                groups[bisect_left(cuts, end)][side].append(i)
        links = [(i, j) for own_a, own_b in groups for i in own_a for j in own_b]
        n.update(set(links))
        rows.append(((len(ids[0]), len(ids[1]), len(groups)), ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups), links))
    best = Counter()
    for (i, _), count in n.items():
        best[i] = max(best[i], count)
    return [(*counts, len(links), groups, sum(n[p] == best[p[0]] for p in links), sum(n[p] for p in links)) for counts, groups, links in rows]


def _ends(tokens):
    at = 0
    for token in tokens:
        at += len(token)
        yield at


@pytest.mark.parametrize("sent", [1 << 20, 10, 0])
def test_alignment_equals_whole_texts(spark, folder, sent):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    aligned = token_alignment.align_tokenizers(df, folder).cache()
    got = {r.doc_id: r for r in token_alignment.score_links(spark, aligned, sent).collect()}
    names = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert [tuple(got[i][c] for c in names) for i in range(len(TEXTS))] == plain(folder, TEXTS)


def test_empty_table(spark, folder):
    aligned = token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert token_alignment.score_links(spark, aligned).count() == 0
