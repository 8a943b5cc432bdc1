"""Tell strings drawn at random from words, names, numbers and code.

Two explanations of a string are compared: that each sign was drawn with equal
chance from an alphabet, and that each followed the one before as in usual text.
Compression can't tell them apart in short strings, as it stores both as they are.
"""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np

CLASSES = [string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/=_-", "!\"#$%&'()*,.:;<>?@[\\]^`{|}~"]
# Numbers are drawn from digits, and hexadecimal ones from 16 signs.
_NUMBERS = [string.digits, "0123456789abcdef", "0123456789ABCDEF"]
MOST_BITS = 5
# Shows which signs follow each other in prose, code and configuration.
USUAL = """
the of and to in is that for with as on are this be from by not have it or an at was which can will all has use you your their more when
der die das und ist nicht von mit den ein eine auf werden auch sich dem des im zu el la los de que en una por con para del se las como le
les des est une dans pour que qui sur pas avec sont plus son access account authentication authorization application between before change
connection configuration current database default delete description directory different environment error example execute expires
following function generate header information install instance invalid language library message method missing number object operation
option parameter password permission please position possible private process production project provided public question received refresh
register remember request required response return rotate running schema security sensitive server service session should something source
standard started storage string support system through tomorrow together transaction type understand until update user valid validate value
version warning without working wurde können zwischen während einer bereits Schlüssel Kennwort Benutzer Anwendung access_token accessToken
refresh_token client_secret clientSecret client_id clientId api_key apiKey get_token getSecret secret_name passwordHash auth_token user_id
privateKey public_key sessionId requestId placeholder changeme username HTTP HTTPS JSON NULL TRUE FALSE TODO README.md MAX_SIZE API_KEY
ACCESS_KEY_ID DB_HOST HAVE_STRUCT UNKNOWN_METHOD DEFAULT_TIMEOUT_SECONDS config.yaml settings.json index.html __init__.py os.environ
self.client get_user() https://www.example.com/path/index.html?id=1&name=value user@example.com 2024-01-31T12:45:00Z 2023-11-28 10:30 1,000
v1.2.3 4000123412341234 012345678901234567890123456789 1700000000000 +49 170 555-0100 127.0.0.1:8080 0x10 ${VARIABLE} {{ value }} <name> </name> [link](#anchor) (see below), "key": value; item[0] a->b x == y && !z ||
// -- ### *** ~~~~~ ----- ===== _____ ...
"""


def alphabet(text: str) -> str:
    """The signs that a random string like ``text`` is drawn from."""
    signs = set(text)
    return next((x for x in _NUMBERS if signs <= set(x)), "") or "".join(x for x in CLASSES if signs & set(x))


@lru_cache(16)
def _usual_bits(words: str) -> np.ndarray:
    """Bits that each ASCII sign takes after each other one in text like ``words``; sign 0 starts a string."""
    kind = np.full(128, len(CLASSES))
    for k, signs in enumerate(CLASSES):
        kind[[ord(x) for x in signs]] = k
    lower = np.array([ord(chr(x).lower()) for x in range(128)])
    kinds, pairs, single = np.full((len(CLASSES) + 1, len(CLASSES)), 0.5), np.zeros((128, 128)), np.ones(128)
    for word in words.split():
        last = 0
        for sign in (ord(x) if x.isascii() else 0 for x in word):
            if sign:
                kinds[kind[last], kind[sign]] += 1
                pairs[lower[last], lower[sign]] += 1
                single[lower[sign]] += 1
            last = sign
    bits = np.zeros((128, 128))
    for k, signs in enumerate(CLASSES):
        at = np.array([ord(x) for x in signs])
        like = lower[at]
        often = single[like] / single[like].sum()
        seen = pairs[lower][:, like]
        # Any digit may follow any other; letters and marks have habits.
        chance = (seen + 4 * often) / (seen.sum(1, keepdims=True) + 4) if k else np.full((128, 10), 0.1)
        bits[:, at] = -np.log2(chance * (kinds[:, k] / kinds.sum(1))[kind][:, None])
    return bits


def random_bits(text: str, words: str = USUAL) -> float:
    """How many bits fewer ``text`` takes as a random string than as text like ``words``.

    Signs outside ASCII don't count, and no sign counts for more than ``MOST_BITS``: one odd sign proves little.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 128, codes, 0)
    gain = _usual_bits(words)[np.append(0, codes[:-1]), codes] - np.log2(max(1, len(alphabet(text))))
    return float(np.minimum(gain, MOST_BITS)[codes > 0].sum())
