"""Encode and decode pages as WARC 1.1 response and revisit records (ISO 28500)."""

import re
from base64 import b32encode
from hashlib import sha1
from urllib.parse import quote, unquote

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in Base32, the conventional format for web archives."""
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def encode_record(page: dict, date: str) -> bytes:
    """Serialize a page's ``record_id, page_id, url, payload`` as a WARC record.

    If ``original_id`` is set, the record is a revisit: it omits the payload but keeps the HTTP
    headers, including the original content length.
    """
    payload, url = page["payload"], page["url"]
    is_revisit = page["original_id"] is not None
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else payload
    )
    target_uri = (
        _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url) if url else _NO_URL
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['original_id']}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Quoted-URL": (
            None if url is None or url == target_uri != _NO_URL else quote(url)
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE


def decode_record(record: bytes) -> dict:
    """Parse a record written by ``encode_record``, verifying the payload digest of responses."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    target_uri = (
        None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
    )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": unquote(fields["Quoted-URL"]) if "Quoted-URL" in fields else target_uri,
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "payload_bytes": int(_fields(http_header)["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
