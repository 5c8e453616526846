"""Derivatives of web archive responses: linked metadata and plain-text conversion records.

Each response record becomes a ``metadata`` record with the source's headers and digests
and a ``conversion`` record with its plain text. Both refer to the response by its record
id, and both are written as WARC/1.1 records that any archive reader takes.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillkit.llm.pages import text_runs

DERIVED = ("refers_to string, warc_type string, record_id string, target_uri string, warc_date string, "
           "content_type string, source_digest string, block_digest string, content string, record binary")


def digest(block: bytes) -> str:
    """A labelled SHA-1 digest in base 32, the form archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _unchunked(body: bytes) -> bytes:
    """The data of a body sent in chunks; a body that isn't chunked stays as it is."""
    data, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        data.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(data) if data else body


def _inflated(body: bytes, coding: str) -> bytes:
    """What a compressed body holds, as far as it is whole; archives also keep bodies that are already inflated."""
    for bits in (31,) if "gzip" in coding else (15, -15):
        data, rest = [], body
        try:
            while rest:  # a body may have several parts
                part = zlib.decompressobj(bits)
                data.append(part.decompress(rest))
                rest = part.unused_data
        except zlib.error:
            pass
        if data:
            return b"".join(data)
    return body


def decoded_body(headers: list[tuple[str, str]], body: bytes) -> bytes | None:
    """The body without its transfer and content encodings, or none if one of them is not known."""
    def codings(name: str) -> list[str]:
        return [c.strip().lower() for k, v in headers if k.lower() == name for c in v.split(",") if c.strip()]
    for coding in reversed(codings("content-encoding") + codings("transfer-encoding")):
        if coding == "chunked":
            body = _unchunked(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body, coding)
        elif coding != "identity":
            return None
    return body


def plain_text(headers: list[tuple[str, str]], body: bytes) -> str:
    """All visible text of an HTML body, its title first, a line for each block; the characters of any other text body.

    Bodies in an unknown encoding and those that aren't text have an empty text.
    """
    kind = next((v for k, v in headers if k.lower() == "content-type"), "text/html")
    charset = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", kind, re.IGNORECASE)
    mime, data = kind.partition(";")[0].strip().lower(), decoded_body(headers, body)
    if data is None or not (mime.startswith("text/") or "html" in mime):
        return ""
    try:
        text = data.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):  # codecs that are not for text
        text = data.decode("utf-8", "replace")
    return "\n".join(run for _, run, _, _ in text_runs(text, visible=True)) if "html" in mime else text


def to_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A WARC/1.1 record; headers without a value are left out."""
    lines = ["WARC/1.1", *(f"{k}: {' '.join(v.split())}" for k, v in headers.items() if v), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in DERIVED.split(", ")]
    for batch in batches:
        rows = []
        for source in batch.to_pylist():
            block = source["block"] or b""
            head, _, body = block.partition(b"\r\n\r\n")
            payload = source["payload_digest"] or digest(body)
            lines = [line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:]]
            fields = [(k.strip(), v.strip()) for k, _, v in lines if k.strip()]
            about = {"http-headers": fields,
                     "payload-digest": payload, "block-digest": digest(block), "payload-length": len(body)}
            for kind, mime, content in (("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
                                        ("conversion", "text/plain; charset=utf-8", plain_text(fields, body))):
                data = content.encode("utf-8", "replace")
                name = f"{kind} {source['record_id']} {source['target_uri']}"
                record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
                headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source["record_id"],
                           "WARC-Target-URI": source["target_uri"], "WARC-Date": source["warc_date"],
                           "WARC-Block-Digest": digest(data), "Content-Type": mime}
                rows.append((source["record_id"], kind, record_id, source["target_uri"], source["warc_date"], mime,
                             payload, digest(data), content, to_record(headers, data)))
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [pa.string()] * (len(names) - 1) + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows for each response: its metadata and its conversion record.

    ``responses`` holds record_id, target_uri, warc_date, payload_digest (strings) and
    ``block``, the HTTP response as received. A missing payload digest is computed; a null
    or empty block gives empty text. Chunked and compressed bodies are decoded for the text;
    digests are of the block as received. Ids depend only on the source, so a second run makes
    the same records, and repeated rows give repeated records.
    """
    return (responses.select("record_id", "target_uri", "warc_date", "payload_digest", "block")
            .mapInArrow(_derived, DERIVED))
