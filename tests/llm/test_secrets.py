"""All credentials here are made up for the tests."""

import base64
import json

from revlens.llm.secrets import der_parts, find_secrets, redact, scan_secrets
from tests.llm.samples import frame


def der(tag, *parts):
    body = b"".join(parts)
    n = len(body)
    return bytes([tag]) + (bytes([n]) if n < 128 else bytes([0x82]) + n.to_bytes(2, "big")) + body


RSA = der(0x30, der(2, b"\0"), *(der(2, bytes([i + 1]) * 40) for i in range(8)))
PKCS8 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x03"), der(5)), der(4, RSA))


def coded(data):
    return base64.urlsafe_b64encode(data if isinstance(data, bytes) else json.dumps(data).encode()).decode().rstrip("=")


def kinds(text):
    return [(k, text[a:b]) for k, a, b in find_secrets(text)]


def test_plain_kinds():
    assert kinds('é API_key = "abcdefghijkl", token=short') == [("assign", 'API_key = "abcdefghijkl')]
    assert kinds("AKIAABCDEFGHIJKLMN AKIASHORT") == [("access", "AKIAABCDEFGHIJKLMN")]
    assert kinds("x0123456789abcdefz 0123456789abcde") == [("hex", "0123456789abcdef")]


def test_keys_count_only_if_their_lengths_add_up():
    for key in (RSA, PKCS8):
        text = base64.b64encode(key).decode()
        assert kinds(f"see {text} .") == [("key", text)]
        assert kinds(f"see {text[:-8]} .") == []
        assert kinds(key.hex()) == [("hex", key.hex()), ("key", key.hex())]
        lines = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
        armoured = f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END"
        assert kinds(armoured + " RSA PRIVATE KEY-----") == [("key", armoured)]
    assert der_parts(RSA[:-1]) is None


def test_armoured_keys_in_json_and_source_code():
    text = base64.b64encode(PKCS8).decode()
    lines = [text[i:i + 64] for i in range(0, len(text), 64)]
    pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])
    stored = json.dumps({"type": "service_account", "private_key": pem})
    sources = [stored, json.dumps(stored), stored.replace("/", "\\/").replace("=", "\\u003d"), pem.replace("\n", "\\r\\n"),
               'key = "' + '\\n" +\n    "'.join(pem.split("\n")) + '"', "['" + "',\n '".join(pem.split("\n")) + "']"]
    for source in sources:
        (kind, found), = kinds(source)
        assert kind == "key" and found.startswith("-----BEGIN") and found.endswith("-----END")
        assert lines[0][:30] not in redact(source) and lines[-1][:9] not in redact(source)
    assert kinds(stored.replace(lines[1], lines[1][:-4])) == []


def test_keys_with_headers_and_further_structures():
    cipher = base64.b64encode(bytes(range(200))).decode()
    head = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    for text in (head + cipher + "\n-----END", (head + cipher + "\n-----END").replace("\n", "\\n")):
        assert kinds(text) == [("key", text)]
    assert kinds(head + cipher[:-8] + "\n-----END") == []
    plain = f"-----BEGIN RSA PRIVATE KEY-----\nComment: mine\n\n{base64.b64encode(RSA).decode()}\n-----END"
    assert kinds(plain) == [("key", plain)]
    by_password, digest = (der(0x30, der(0x30, der(6, bytes.fromhex(oid)), der(0x30)), der(4, b"x" * 64))
                           for oid in ("2a864886f70d01050d", "608648016503040201"))
    dsa = der(0x30, der(2, b"\0"), *(der(2, bytes([i + 1]) * 40) for i in range(5)))
    for key in (by_password, dsa):
        text = base64.b64encode(key).decode()
        assert kinds(text) == [("key", text)]
    assert kinds(base64.b64encode(digest).decode()) == []
    assert ("key", RSA.hex().upper()) in kinds(RSA.hex().upper())


def test_signed_tokens_need_a_header_with_an_algorithm():
    good = f"{coded({'alg': 'HS256'})}.{coded({'sub': 'a'})}.{'s' * 20}"
    bad = f"{coded({'typ': 'x'})}.{coded({'sub': 'a'})}.{'s' * 20}"
    assert kinds(f"{good} {bad}") == [("signed", good)]


def test_rows_and_redaction(spark):
    texts = [None, "", "no secret", "é password=abcdefabcdefabcdef x", "a" * 200000]
    rows = {r.doc_id: r for r in scan_secrets(frame(spark, texts)).collect()}
    assert len(rows) == 5 and rows[0].spans == "" and rows[4].n_hex == 1
    assert rows[3].spans == "assign:2:29,hex:11:29" and len(rows[3].found) == 2
    assert redact(texts[3]) == "é [secret] x" and redact(None) is None and redact("none") == "none"
    assert scan_secrets(frame(spark, []).limit(0)).collect() == []
