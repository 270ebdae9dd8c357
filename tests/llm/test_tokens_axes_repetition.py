"""Tokenizer alignment, whitening and repetition rules against plain calculations on small made-up rows."""

import bisect
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tickframe.llm import alignment, repetition, whitening

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Made up for the tests; some hold marks that a tokenizer treats specially or alters.
TEXTS = [
    "The quick brown fox jumps over the lazy dog, and the dog sleeps.",
    "the dog the dog the dog",
    "the dog the dog the dog",
    None,
    "",
    " ",
    "\n\n a\tb  c ",
    "Größe über Éoiviç 12345 中文 \U0001f600 \u0000 end",
    "a▁b is altered",
    "<|endoftext|> <s> </s> <0x41> are plain text",
    "x" * 3000 + " " + "word " * 9000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k if k != 2 else 1, text, "clash", 1) for k, text in enumerate(TEXTS)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, n long").repartition(3)


def bytes_of_ids():
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    plain = [k for k in range(256) if 33 <= k < 127 or 161 <= k < 173 or k >= 174]
    letter = {chr(k): k for k in plain} | {chr(256 + i): k for i, k in enumerate(k for k in range(256) if k not in plain)}
    byte = re.compile(r"<0x(..)>")
    one = lambda k: bytes(letter[c] for c in first.id_to_token(k))
    other = lambda k: bytes([int(byte.fullmatch(second.id_to_piece(k))[1], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()
    return first, second, one, other


def test_alignment_matches_token_by_token_comparison(docs):
    first, second, one, other = bytes_of_ids()
    plain, counts = [], Counter()
    for row in docs.collect():
        text = f" {row.text}" if row.text else ""
        found = []
        for ids, name in ((first.encode(text, add_special_tokens=False).ids, one), (second.encode(row.text or ""), other)):
            ends = np.cumsum([len(name(k)) for k in ids]).tolist()
            found.append([(begin, end, k) for begin, end, k in zip([0, *ends], ends, ids)])
            if b"".join(map(name, ids)) != text.encode():
                found = [[], []]
                break
        a, b = found
        common = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups = [([], []) for _ in common]
        for side, tokens in enumerate(found):
            for _, end, k in tokens:
                groups[bisect.bisect_left(common, end)][side].append(str(k))
        links, at = [], 0
        for begin, end, k in a:
            while b[at][1] <= begin:
                at += 1
            links += [(k, x) for start, _, x in b[at : at + end - begin] if start < end]
        counts.update(links)
        name = hashlib.sha256(";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups).encode()).hexdigest() if a else ""
        plain.append((row.doc_id, len(a), len(b), len(groups), links, name))
    best = Counter()
    for (_, k), n in counts.items():
        best[k] = max(best[k], n)
    want = sorted((str(k), *sums, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), name) for k, *sums, links, name in plain)
    got = alignment.align_tokenizers(docs, *FILES)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted((str(row[0]), *row[1:]) for row in got.collect()) == want
    assert sum(row[1] == 0 for row in want) >= 3
    assert {(row.a, row.b): row.n for row in alignment.linked_ids(docs, *FILES).collect()} == counts


def test_alignment_of_an_empty_table(docs):
    assert alignment.align_tokenizers(docs.where("false"), *FILES).count() == 0


@pytest.mark.parametrize("values", [np.arange(1, 31) ** 2.0, np.repeat([1.0, 2, 3], 10), 1 + np.arange(30) * 1e-7, np.append(np.zeros(20), np.arange(1, 11)), np.zeros(30), np.logspace(-9, 2, 30)])
def test_eigenvectors_with_close_equal_and_zero_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(30, 30)))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.eigenvectors(matrix)
    assert np.abs(axes.T @ axes - np.eye(30)).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() <= 1e-14 * max(np.abs(matrix).max(), 1)
    assert np.allclose(found, np.sort(values)[::-1], rtol=1e-6, atol=1e-13 * max(values.max(), 1))


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 20)) * np.arange(1, 21) / 8).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 19, [float("nan")] * 20, [float("inf"), *[0.0] * 19], [None, *[0.0] * 19]]
    rows = [(k, vector, "clash") for k, vector in enumerate([*vectors, *vectors[:40], *odd])] + [(None, vectors[0], None)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string"), most=16).toPandas()
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    away = (n * fit - sums) / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    want = (n * x - sums) / n @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert len(got) == 341 * 16 and got["vec_id"].isna().sum() == 16 and (got["n"] == n).all()
    first = got[got["vec_id"] < 300].sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(first["whitened"].to_numpy().reshape(-1, 16)), np.abs(want), atol=1e-9)
    assert (first["deviation"].to_numpy().reshape(-1, 16) == ((n * x - sums) ** 2).sum(1)[:, None]).all()
    assert np.allclose(first["explained"][:16], values[::-1][:16] / values.sum()) and got["identity_error"].max() < 1e-10


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.where("false")).count() == 0


def test_repetition_matches_counting_of_windows(spark):
    rng = np.random.default_rng(7)
    text = lambda k, kinds: " ".join(f"é{x}" for x in rng.integers(0, kinds, k))
    phrase = text(12, 999)
    texts = [*(text(int(rng.integers(1, 300)), int(rng.integers(1, 60))) for _ in range(80)), None, "", "\n \n", "one", "a " * 20_000]
    texts += [f"{phrase}\n{text(60, 10**6)}\n{phrase}\n#1 | *2", f"{phrase} {phrase}", "same line\n same line\nsame line\n\n\n" * 3, "x y\x1cz " * 3]
    texts += [f"{passage} {text(900, 10**6)} {passage}" for passage in (text(40, 10**6), text(60, 10**6))]
    rows = [(k, one, "clash") for k, one in enumerate(texts)] + [(None, texts[0], None)]
    got = {row.doc_id: row for row in repetition.repetition_rules(spark.createDataFrame(rows, "doc_id long, text string, repeats string")).collect()}
    for k, one in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", one or "")

        def covered(width):
            windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
            times = Counter(windows)
            return sorted({i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(width)})

        lines = [line for line in (one or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        repeated = len(covered(8))
        base = len(words) < 20 or 100 * repeated > 30 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", one or "")), len(lines) - len(set(lines)), repeated, base)
        row = got[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == want
        assert [i for span in row.repeats for i in range(span.start, span.end)] == covered(4)
        if len(words) < 1000:
            longest = max((width for width in range(1, len(words)) if covered(width)), default=0)
            assert row.longest_repeat == longest
            assert row.kept == (not base and len(covered(4)) <= 0.4 * len(words) and longest <= 50)
    assert got[None].n_words == got[0].n_words
    assert got[len(texts) - 2].kept and not got[len(texts) - 1].kept and not got[len(texts) - 1].base_failed
