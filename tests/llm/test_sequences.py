"""Token files against the tokenizer library. All texts are made up."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from pillbox.llm import sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_give_back_every_document(spark, tmp_path):
    rows = [(5, "one two three", 1), (-3, None, 2), (9, "", 3), (7, "long words " * 3000, 4), (None, "no number", 5), (8, "Ünï 漢字 <|endoftext|> !", 6), (8, "again", 7), (8, "again", 8)]
    rows += [(100 + i, f"text number {i} " * (i % 9), i) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, key int")
    files = sequences.write(table, PATH, f"{tmp_path}/files", length=64)
    library, start, want = Tokenizer.from_file(PATH), 0, []
    encoded = []
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        encoded += ids
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = sorted((tuple(r) for r in sequences.read_documents(files).collect()), key=lambda r: r[1])
    # Texts of one number may come in any order.
    same = lambda rows: [r for r in rows if r[0] != 8]
    assert same(got) == same(want)
    assert sorted(r[2:] for r in got if r[0] == 8) == sorted(r[2:] for r in want if r[0] == 8)
    assert all(a[1] + a[2] == b[1] for a, b in zip(got, got[1:]))
    for row in files.collect():
        file = sequences.TokenFile(row.path)
        first, mask = file.sequence(0)
        assert len(first) == len(mask) == 64 and not first.flags.owndata
        last = file.sequence(row.sequences - 1)[1]
        assert sum(np.count_nonzero(file.batch(i)[1]) for i in range(file.batches)) == row.tokens == 64 * (row.sequences - 1) + np.count_nonzero(last)


def test_no_documents(spark, documents, tmp_path):
    files = sequences.write(documents([]), PATH, f"{tmp_path}/none")
    assert files.count() == 0 and sequences.read_documents(files).count() == 0
