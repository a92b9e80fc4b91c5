"""Token files and their Elias-Fano coded boundaries, by exact round trips."""

from __future__ import annotations

from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from ludex.llm.elias_fano import EliasFano
from ludex.llm.queries import tokenizer_json
from ludex.llm.token_files import read_token_files, write_token_files
from ludex.sources.tables import new_scratch_dir


@pytest.mark.parametrize("high", [0, 1, 7, 5_000, 1 << 40, (1 << 63) - 1])
def test_any_sorted_integers_come_back(high):
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 600, 9_000):
        values = np.sort(rng.integers(-high, high, n, endpoint=True))
        coded, rest = EliasFano.from_buffer(memoryview(EliasFano.of(values).to_bytes() + b"rest"))
        assert bytes(rest) == b"rest"
        ranks = rng.permutation(n)
        assert (coded.select(ranks) == values[ranks]).all()


def test_space_is_near_the_minimum():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2_000, 50_000))
    assert 8 * len(EliasFano.of(values).to_bytes()) < 50_000 * (np.log2(values[-1] / 50_000) + 2.1) + 1_000


@pytest.mark.parametrize("file_ids", [500, 4_000_000])
def test_documents_come_back_in_order(spark, docs, odd_rows, tokenizer_dir, file_ids):
    content = tokenizer_json("byte_bpe_50k.json", tokenizer_dir)
    tokenizer, path = Tokenizer.from_str(content), new_scratch_dir(spark, "token-files")
    write_token_files(docs, path, content, end_id=0, file_ids=file_ids)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    total = 0
    for row in found:
        assert row.start == total
        total += len(row.ids) // 4
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda x: (x is not None, x or 0))
    expected = [(r[0], array("I", [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]).tobytes()) for r in odd_rows]
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == sorted((str(i), b) for i, b in expected)


def test_an_empty_table_gives_no_documents(spark, no_docs, tokenizer_dir):
    path = new_scratch_dir(spark, "token-files")
    write_token_files(no_docs, path, tokenizer_json("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    assert read_token_files(spark, path).count() == 0
