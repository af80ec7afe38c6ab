"""Hand-labelled sentences with PII spans marked by ⟦ and ⟧. All values are synthetic."""

import re

PII_SENTENCES = [
    "Our London office takes calls on phone ⟦020 7946 0958⟧ until five.",
    "Write to ⟦jane (at) example (dot) org⟧ if the parcel is late.",
    "The request came from ⟦2001:db8:85a3:0:0:8a2e:370:7334⟧ shortly after midnight.",
    "Ping ⟦2001:db8::ff00:42⟧ and tell me what you see.",
    "Her social security number is ⟦078-05-1120⟧, according to the form.",
    "You can reach the night nurse on ⟦(212) 555-0188⟧.",
    "Text me on ⟦07700 900123⟧ when you land.",
    "Appelez le ⟦01 99 00 12 34⟧ avant midi.",
    "Fragen bitte an ⟦info[at]beispiel.de⟧ senden.",
    "My old card was ⟦3782 822463 10005⟧ and it expired in May.",
    "Fax the signed copy to ⟦415-555-0134⟧ by Friday.",
    "Send the slides to ⟦tom [at] example [dot] com⟧, please.",
    'The config had api_key = "⟦4be91c07d3a85f62e0b7c9d14a3f58e6⟧" in plain sight.',
    "Contact: ⟦maria.lopez@example.net⟧ or ⟦+34 600 000 123⟧",
    "The router answers at ⟦192.0.2.17⟧ but not over the tunnel.",
    "Charge it to ⟦4111-1111-1111-1111⟧ as usual.",
    "His desk line is ⟦212.555.0161⟧ these days.",
    "Ruf mich unter ⟦030/23125 417⟧ an.",
    "Mail ⟦bob at example dot com⟧ for a copy.",
    "The insurance number on file is ⟦QQ 12 34 56 C⟧.",
]
NON_PII_SENTENCES = [
    "ISBN 978-3-16-148410-0 costs 1 234 567 euros",
    "The second edition (ISBN 0-306-40615-2) is out of print.",
    "Revenue rose to $12,480,300 in the third quarter, up 14% on 2023.",
    "The train leaves at 14:35 and arrives at 18:02:30 sharp.",
    "See chapter 12, pp. 341-367, and table 4.2 for the figures.",
    "Version 3.11.4 was released on 2023-06-07.",
    "The summit lies at 46.5586 north, 7.8350 east.",
    "Das Haus kostete 349.000,00 Euro im Jahr 2019.",
    "They won 3-1 after losing 0-2 in the first leg.",
    "Call parse_header(line) before you open notes.txt again.",
    "The war lasted from 1914-1918 (see above).",
    "More at https://example.org/news/story-42 tomorrow.",
    "Mix 250 g flour with 125 ml milk and bake at 180 degrees.",
    "The population grew from 8 400 000 to 9 100 000 in ten years.",
    "Meet me at noon at the station (north exit).",
    "Pi is about 3.14159265 and e about 2.71828.",
    "Flight BA 2490 boards at gate 27B.",
    "The standard is ISO 8601, not RFC 3339.",
    "Order 10045872 shipped in three boxes.",
    "A light year is 9,460,730,472,580 km.",
]


def parse_labelled_sentences():
    """Yield each sentence with its markers stripped, and the (start, end) offsets of its PII."""
    for sentence in PII_SENTENCES + NON_PII_SENTENCES:
        matches = enumerate(re.finditer("⟦.*?⟧", sentence))
        spans = [
            (match.start() - 2 * n, match.end() - 2 * n - 2) for n, match in matches
        ]
        yield re.sub("[⟦⟧]", "", sentence), spans
