"""Text operators against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import random
import re
from array import array
from collections import Counter, defaultdict

import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludex.llm.line_dedup import drop_common_lines
from ludex.llm.mixing import mix_sources, poisson, source_rates
from ludex.llm.packing import pack
from ludex.llm.quality_rules import Rule, apply_rules, measure, standard_rules, verdict
from ludex.llm.queries import tokenizer_json
from ludex.llm.simhash import drop_near_duplicates, near_duplicates, near_links
from ludex.llm.token_cache import TokenCache
from ludex.llm.token_counts import count_tokens
from ludex.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("min_docs", [2, 10])
def test_common_lines_go_everywhere(docs, odd_rows, min_docs):
    key = lambda line: lower(line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    holders = defaultdict(set)
    for row in odd_rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add((row[0], row[1]))
    expected = Counter()
    for row in odd_rows:
        lines = (row[1] or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < min_docs]
        expected[row[0], "\n".join(kept), len(lines), len(lines) - len(kept), row[4]] += 1
    found = drop_common_lines(docs, min_docs=min_docs).select("doc_id", "text", "n_lines", "n_dropped", "id").collect()
    assert Counter(map(tuple, found)) == expected
    assert any(n for _, _, _, n, _ in expected)


def test_lines_far_into_a_document_have_their_own_bits(spark):
    text = "\n".join(f"line {i}" for i in range(200))
    rows = [(i, text if i < 3 else "\n".join(f"line {j}" for j in range(0, 200, 67))) for i in range(4)]
    found = {r.doc_id: r for r in drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=4).collect()}
    assert found[3].text == "" and found[3].n_dropped == 3
    assert found[0].text == "\n".join(f"line {i}" for i in range(200) if i % 67)


def test_token_counts_equal_the_tokenizers(docs, odd_rows, tokenizer_dir):
    content = tokenizer_json("byte_bpe_50k.json", tokenizer_dir)
    tokenizer = Tokenizer.from_str(content)
    expected = Counter((r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in odd_rows)
    assert Counter(map(tuple, count_tokens(docs, content).collect())) == expected


def test_every_character_has_the_tokenizers_ids(tokenizer_dir):
    content = tokenizer_json("word_bpe_49k.json", tokenizer_dir)
    tokenizer, cache = Tokenizer.from_str(content), TokenCache(content)
    texts = [f"a{chr(c)}b {chr(c)} x" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [t for t, e in zip(texts, expected) if cache.encode(t) != array("I", e.ids).tobytes()] == []


@pytest.mark.parametrize("size", [2048, 64])
def test_packed_sequences_hold_every_id_once(docs, odd_rows, tokenizer_dir, size):
    content = tokenizer_json("word_bpe_49k.json", tokenizer_dir)
    tokenizer = Tokenizer.from_str(content)
    pieces = pack(docs, content, end_id=1, size=size).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
        texts[p.doc_id, p.doc_tokens].append((p.start, bytes(p.ids)))
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total and length
            total += length
        assert total == size or total < size and not total & total - 1
    expected = Counter()
    for r in odd_rows:
        ids = array("I", [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1])
        expected[r[0], len(ids)] += len(ids)
        assert any(ids.tobytes()[4 * start : 4 * start + len(part)] == part for start, part in texts[r[0], len(ids)])
    assert Counter({k: sum(len(part) // 4 for _, part in v) for k, v in texts.items()}) == expected


def simple_fingerprint(text: str) -> int:
    words = WORD.findall(lower(text))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, odd_rows):
    prints = [simple_fingerprint(r[1] or "") for r in odd_rows]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((odd_rows[i][0] for i in range(len(group)) if group[i] == g and odd_rows[i][0] is not None), default=None) for g in group}
    expected = Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(odd_rows, prints, group))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    order = lambda r: (r[0] is None, r[0] or 0, hashlib.sha256((r[1] or "").encode()).hexdigest())
    firsts = [min((r for r, g in zip(odd_rows, group) if g == one), key=order) for one in set(group)]
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter((r[0], r[1] or "") for r in firsts)


@pytest.mark.parametrize(("distance", "crowded"), [(2, 1 << 16), (2, 90), (1, 20), (3, 90)])
def test_many_fingerprints_near_one_anchor(spark, distance, crowded):
    rng = random.Random(distance)
    flip = lambda value, n: value ^ sum(1 << i for i in rng.sample(range(64), n))
    values = {flip(base, rng.choice([1, 2, 3, 4])) - (1 << 63) for base in (rng.getrandbits(64) for _ in range(3)) for _ in range(250)} | {rng.getrandbits(63) for _ in range(50)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(4)
    found = {r.node: r.root for r in connected_components(near_links(prints, distance, crowded)).collect()}
    group = {v: v for v in values}
    while True:
        links = [(a, b) for a in values for b in values if group[a] > group[b] and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
        if not links:
            break
        for a, b in links:
            group[a] = min(group[a], group[b])
    assert {v: found.get(v, v) for v in values} == group and len(set(group.values())) < len(values) - 100


def test_null_and_repeated_ids_do_not_merge_documents(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(8)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:]] + [(None, texts[0]), (None, texts[5]), (8, texts[6])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter(rows[:8])


def simple_measures(text: str) -> tuple:
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_a_plain_count(docs, odd_rows):
    found = apply_rules(docs).collect()
    expected = Counter((r[0], *simple_measures(r[1] or "")) for r in odd_rows)
    assert Counter(tuple(r)[:6] for r in found) == expected
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    backwards = apply_rules(docs, standard_rules()[::-1], sample_rows=1).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, backwards))


def is_kept(text: str) -> bool:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat = simple_measures(text)
    lines = text.count("\n") + 1
    bullets, cut = len(regex.findall(r"(?m)^[ \t]*[-*•‣]", text)), len(regex.findall(r"(?m)(?:\.\.\.|…)[ \t]*$", text))
    return not (
        n_words < 50 or 100 * n_repeat > 50 * n_words or 10 * n_symbols > n_words or 2 * n_dup_lines > lines or not 2 * n_words <= word_chars <= 25 * n_words
        or 2 * len(regex.findall(r"\p{L}", text)) < word_chars or 2 * len(regex.findall(r"\p{Lu}", text)) > word_chars
        or bullets >= 5 and 10 * bullets > 9 * lines or cut >= 5 and 10 * cut > 3 * lines or 4 * len(regex.findall(r"</?[a-zA-Z][^<>]{0,200}>", text)) > n_words
    )


def test_each_rule_rejects_what_it_says(spark):
    prose = lambda n, shape="{}": "\n".join(shape.format(" ".join(f"tree{i}leaf{'abcdefgh'[i % 8]}x" for i in range(k * 10, k * 10 + 10))) for k in range(n))
    texts = [prose(8), prose(8).upper(), prose(8, "- {}"), prose(8, "{}..."), prose(8, "<b> <i> <u> {}"), prose(8, "# $ {}"), prose(8).replace("e", "7").replace("x", "8").replace("l", "9").replace("a", "1").replace("r", "2"), "a b c d e f g " * 9, prose(6) + "\nsame" * 30, prose(4), prose(8).replace("leaf", "leaf" * 9)]
    found = {r.doc_id: r.kept for r in apply_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert found == {i: is_kept(t) for i, t in enumerate(texts)}
    assert found[0] and sum(found.values()) == 1


def test_rules_after_a_rejection_are_not_worked_out(spark):
    many, *_ = standard_rules()
    costly = Rule("costly", F.when(many.rejects, F.raise_error(F.lit("worked out")).cast("boolean")).otherwise(F.lit(False)))
    words = " ".join(f"w{i}" for i in range(60))
    measured = measure(spark.createDataFrame([(1, words), (2, words + " #" * 30)], "doc_id int, text string"))
    assert {r.id: r.why for r in measured.select("id", verdict([many, costly]).alias("why")).collect()} == {1: None, 2: "many_symbols"}
    with pytest.raises(Exception, match="worked out"):
        measured.select(verdict([costly, many])).collect()


def test_poisson_draws_have_their_mean_and_reruns_agree(spark):
    draws = spark.range(40_000).select(((F.col("id") + 0.5) / 40_000).alias("u"))
    for rate in (0.3, 1.0, 7.5, 20.0):
        mean, variance = draws.select(poisson(F.lit(rate), F.col("u")).alias("n")).agg(F.avg("n"), F.var_pop("n")).first()
        assert mean == pytest.approx(rate, rel=0.01) and variance == pytest.approx(rate, rel=0.02)


def test_sources_meet_their_weights(spark):
    rows = [(i, f"text number {i} " * 3, "big" if i % 10 else None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    mixed = mix_sources(docs, alpha=0.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts[None] == pytest.approx(10_000, rel=0.05)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, mix_sources(docs.repartition(7), alpha=0.0).collect()))
    assert {r.source for r in mix_sources(docs, {"big": 1.0}).select("source").distinct().collect()} == {"big"}
    assert all(math.isfinite(r.rate) for r in source_rates(docs).collect())


def test_rare_sources_meet_high_weights(spark):
    rows = [(i, f"text {i:05}", "rare" if i % 100 == 0 else "big") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for weight in (0.5, 0.9):
        counts = {r.source: r["count"] for r in mix_sources(docs, {"rare": weight, "big": 1 - weight}).groupBy("source").count().collect()}
        assert counts["rare"] == pytest.approx(20_000 * weight, rel=0.05) and counts["big"] == pytest.approx(20_000 * (1 - weight), rel=0.08)
    copies = [r["count"] for r in mix_sources(docs, {"rare": 1.0}).groupBy("doc_id").count().collect()]
    mean = sum(copies) / 200
    assert sum((n - mean) ** 2 for n in copies) / 200 == pytest.approx(100, rel=0.35)  # draws of their own, not one draw repeated


def test_odd_documents_can_be_mixed(docs):
    assert mix_sources(docs).columns == docs.columns
    assert mix_sources(docs).count() > 0


def test_empty_tables(no_docs, tokenizer_dir):
    content = tokenizer_json("byte_bpe_50k.json", tokenizer_dir)
    for result in (drop_common_lines(no_docs), count_tokens(no_docs, content), pack(no_docs, content, 0), near_duplicates(no_docs), apply_rules(no_docs), mix_sources(no_docs), drop_near_duplicates(no_docs)):
        assert result.count() == 0


def test_kept_text_digest_is_of_utf8(spark):
    row = drop_common_lines(spark.createDataFrame([(1, "é")], "doc_id long, text string")).select(F.sha2("text", 256).alias("d")).first()
    assert row.d == hashlib.sha256("é".encode()).hexdigest()
