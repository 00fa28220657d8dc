"""Token files: an exact round trip against encoding whole texts at once."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from odd_rows import odd_documents, pairs, stored_documents
from tokenizers import Tokenizer

from popstats.llm.token_files import TOKENIZER, read_token_files, sequence, token_index, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def whole_ids(text):
    return [*Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["stored", "odd"])
def test_documents_read_back_equal_whole_texts(spark, name):
    df, rows = stored_documents(spark) if name == "stored" else (odd_documents(spark), None)
    tokenizer = Tokenizer.from_file(PATH)
    rows = sorted(rows or pairs(df), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want, start = [], 0
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, token_index(df, PATH).collect()), key=lambda r: r[1])
    assert got == want


def test_sequences_have_one_length_and_a_mask(spark, tmp_path):
    df = spark.createDataFrame([(i, f"word {i} " * 40) for i in range(20)], "doc_id long, text string").coalesce(1)
    files = write_token_files(df, str(tmp_path), PATH, length=16, batch_rows=4)
    ids = [x for i in range(20) for x in whole_ids(f"word {i} " * 40)]
    for file in files:
        total, at = file["tokens"], 0
        with pa.ipc.open_file(pa.memory_map(file["ids_file"])) as f:
            assert str(f.schema.field("ids").type) == "fixed_size_list<item: uint16>[16]"
        while at < total:
            got, mask = sequence(file["ids_file"], at // 16, batch_rows=4)
            assert len(got) == 16 and mask.sum() == min(16, total - at)
            assert got[mask].tolist() == ids[at : at + 16][: mask.sum()]
            at += 16
        ids = ids[total:]
    assert not ids
    assert read_token_files(spark, str(tmp_path), files).count() == 20


def test_empty_table(spark):
    assert token_index(odd_documents(spark).limit(0), PATH).collect() == []
