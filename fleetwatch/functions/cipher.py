"""Column cipher: AES-256-CBC with PKCS#7 padding, stored as base64(iv):base64(ciphertext).

The key is the SHA-256 digest of the secret's UTF-8 bytes.  Spark's
``aes_encrypt`` in CBC mode draws a fresh random 16-byte IV per value and
returns IV followed by ciphertext, which is split here into the stored text
format.  Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(secret: str) -> Column:
    return F.unhex(F.sha2(F.lit(secret), 256))


def _b64(b: Column) -> Column:
    # standard alphabet with padding, without line breaks
    return F.regexp_replace(F.base64(b), r"[\r\n]", "")


def encrypt(plain: Column, secret: str) -> Column:
    """Encrypt a text column; null stays null.

    ``aes_encrypt`` draws a fresh IV on every evaluation, so its result is
    bound once (as the element of a one-element array) before it is split into
    IV and ciphertext; referencing it twice would mix two encryptions.
    """
    blob = F.aes_encrypt(F.encode(plain, "UTF-8"), _key(secret), F.lit("CBC"), F.lit("PKCS"))

    def to_text(b: Column) -> Column:
        return F.concat(_b64(F.substring(b, 1, 16)), F.lit(":"), _b64(F.call_function("substr", b, F.lit(17))))

    return F.when(plain.isNotNull(), F.element_at(F.transform(F.array(blob), to_text), 1))


def decrypt(token: Column, secret: str) -> Column:
    """Decrypt ``base64(iv):base64(ciphertext)``; null for null, malformed or wrongly keyed values."""
    parts = F.split(token, ":")
    iv_txt = F.try_element_at(parts, F.lit(1))
    ct_txt = F.try_element_at(parts, F.lit(2))
    iv = F.call_function("try_to_binary", iv_txt, F.lit("base64"))
    ct = F.call_function("try_to_binary", ct_txt, F.lit("base64"))
    well_formed = (
        (F.size(parts) == 2)
        & (F.length(iv) == 16)
        & (F.length(ct) > 0)
        & ((F.length(ct) % 16) == 0)
    )
    plain = F.call_function("try_aes_decrypt", F.concat(iv, ct), _key(secret), F.lit("CBC"), F.lit("PKCS"))
    # a wrong key can still yield valid padding over garbage; such text is not UTF-8 and becomes null
    text = F.call_function("try_validate_utf8", plain.cast("string"))
    return F.when(F.coalesce(well_formed, F.lit(False)), text)
