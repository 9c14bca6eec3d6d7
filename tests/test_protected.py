import hashlib
import io
import zipfile

import numpy as np
from pyspark.sql import functions as F

from ratebook.sources import inbox as I
from ratebook.sources import zip_aes


def test_cipher_equals_that_of_spark(spark):
    data = np.random.default_rng(1).integers(0, 256, 160, dtype=np.uint8)
    for size in (16, 24, 32):
        key = bytes(range(size))
        row = spark.range(1).select(F.aes_encrypt(F.lit(data.tobytes()), F.lit(key), F.lit("ECB")).alias("c")).first()
        assert zip_aes.encrypt_blocks(data.reshape(-1, 16), zip_aes.round_keys(key)).tobytes() == bytes(row.c)[:160]


def test_protected_files_come_back_whole(spark):
    files = [("p/", b""), ("p/é.xml", b"<a/>" * 500_000), ("empty", b""), ("same", b"1"), ("same", b"2")]  # made-up entries
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in files:
            archive.writestr(name, content)
    packed = zip_aes.protect(buffer.getvalue(), "Schlüssel".encode())
    altered = bytearray(packed)
    altered[packed.index(b"same") + 40] ^= 1  # within the data of the first file of that name
    packages = spark.createDataFrame([(1, packed), (2, bytes(altered)), (3, buffer.getvalue()), (4, b"no archive"), (5, None)], "file_id long, content binary")
    rows = I.open_packages(packages, "Schlüssel").collect()
    want = {(n, name, len(content), hashlib.sha256(content).hexdigest()) for n, (name, content) in enumerate(files) if n}
    for file_id in (1, 3):
        assert {(r.entry, r.member_path, r.size, r.sha256) for r in rows if r.file_id == file_id} == want
    assert {r.entry: r.error is None for r in rows if r.file_id == 2} == {1: True, 2: True, 3: False, 4: True}
    assert all(r.sha256 is None and r.error for r in rows if r.file_id > 3)
    for password in (None, "wrong"):
        assert all(r.sha256 is None and r.error for r in I.open_packages(packages.filter("file_id = 1"), password).collect())
