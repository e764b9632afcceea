"""The stemmer against word/stem pairs of the published Porter2 (English Snowball) algorithm."""

import pytest

from cantus.functions.porter2 import stem

PAIRS = """
consign consign consigned consign consigning consign consignment consign consist consist
consisted consist consistency consist consistent consist consistently consist consisting consist
consolation consol consolatory consolatori console consol consoled consol consoles consol
consolidate consolid consolidated consolid consoling consol consolingly consol consonant conson
conspicuous conspicu conspiracy conspiraci conspirator conspir conspire conspir constable constabl
constance constanc constancy constanc constant constant knack knack knackeries knackeri knaves knave
knavish knavish kneaded knead kneeling kneel knees knee knightly knight knitted knit knitting knit
knives knive knocker knocker knocking knock caresses caress ponies poni ties tie cats cat feed feed
agreed agre plastered plaster motoring motor sing sing conflated conflat troubled troubl sized size
hopping hop tanned tan falling fall hissing hiss fizzed fizz failing fail filing file happy happi
sky sky generation generat generously generous fluently fluentli cried cri gas gas this this
gaps gap kiwis kiwi hoping hope luxuriating luxuri dying die news news dog's dog yearly year
sayings say communism communism arsenal arsenal beautiful beauti abilities abil national nation
""".split()


@pytest.mark.parametrize("word,expected", list(zip(PAIRS[::2], PAIRS[1::2])))
def test_published_pairs(word, expected):
    assert stem(word) == expected


def test_short_and_apostrophes():
    assert stem("a") == "a" and stem("by") == "by"
    assert stem("'quoted") == "quot"
    assert stem("loves") == "love" and stem("dancing") == "danc" and stem("baby") == "babi"
