"""Labelled sentences from which the personal-data tagger learns. All names and numbers are made up."""

from __future__ import annotations

import re

#: Personal data stands in braces after its kind.
SENTENCES = r"""
write to {email:anna at example dot org} before noon
his address is {email:j.meyer at mail dot example dot com} since May
contact {email:info (at) verein-nord (dot) de} for tickets
mail {email:lucy[at]example[dot]net} or come by
you can reach {email:maria dot lopez at example dot es} on weekdays
{email:jürgen@müller.example} sent the minutes
escribe a {email:peña@correo.example} hoy
ask {email:tom_b(at)example.org} about the keys
send it to {email:press at example dot com}, please
la réponse vient de {email:rené@société.example} hier
the mail from {email:k.ito (at) example (dot) jp} bounced
please tell {email:omar at example dot org} today
bitte an {email:lena at verein dot example} senden
then {email:ruth at office dot example} wrote back
el correo de {email:luis at correo dot example} es nuevo
der Brief ging an {email:kai at post dot example} und an mich
or {email:mia(at)club.example} then
fragen Sie {email:max(at)firma.example} danach
{email:eva(at)example.com} knows
he looked at the dot on page 5
we stayed at home and drew a dot
she pointed at one dot after another
call {phone:0171 5550142} before noon
call {phone:(030) 555 0199} for an appointment
phone {phone:555-0123} after six
tel. {phone:030/5550177} or by post
his number is {phone:(415) 555-0134} since May
her mobile {phone:07700 900123} is off
fax {phone:415-555-0187} and wait
ring {phone:415.555.0166} twice
Telefon {phone:0049 30 5550111} im Büro
téléphone {phone:01 55 50 01 42} le matin
llame al {phone:91 555 01 23} por la tarde
you reach us at {phone:(212) 555-0101} on weekdays
Tel: {phone:089 5550 1234}
the hotline {phone:1-800-555-0199} is free
und dann {phone:(040) 5550-188} wählen
paid with {card:4111.1111.1111.1111} on Monday
the card {card:5500/0000/0000/0004} was blocked
Visa {card:4111_1111_1111_1111} expires soon
charge {card:3400.000000.00009} again
the number {card:6011.0000.0000.0004} was refused
la carte {card:4012.8888.8888.1881} est valable
server {ip:2001:db8::8a2e:370:7334} did not answer
traffic from {ip:fe80::1ff:fe23:4567:890a} was dropped
blocked {ip:192[.]168[.]4[.]12} at night
login from {ip:2001:0db8:85a3:0000:0000:8a2e:0370:7334} yesterday
the host {ip:10[.]20[.]3[.]4} is down
connect to {ip:2001:db8:1::42} first
der Server {ip:fe80::2} antwortet
la máquina {ip:2001:db8:aa::1:9} no responde
the meeting is at 10:30 on 2019-04-12 in room 204
we look at the dot on the map
version 2.14.3 was released on 12.04.2019
a total of 1,204,500 people in 1998
the order 4111111111111112 was shipped
id 9807915762804491 belongs to batch 55
pages 120-134 and 201-219 of volume 12
the score was 3-2 after 90 minutes
between 1914 and 1918 about 20 000 left
token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
password: 7f3a9c55e1b24d and key 0x7fff5fbff8a0
it costs $1,299.00 or 1.150,50 € today
in 1987 he hit .312 with 24 home runs
section 3.1.4 describes the 802.11 standard
see figures 7 and 8, table 12
the ratio 16:9 at 1920x1080 pixels
call it a day at 5 or 6
ISBN 978-3-16-148410-0 was printed in 2004
invoice 2020-00417 of 03/12/2020 over 418.20
he lives at 12 Main Street since 2001
und am 3. Mai 2011 um 14.30 Uhr
le 14 juillet 1789 à 8 heures
el 20 por ciento de los 300 votos
the @ sign and the # sign are keys
follow @nightowl and @daybreak_7 there
we met at noon, 4 of us at least
temperatures of -12 to 35 degrees
flight LH 1234 leaves gate B42 at 17:05
a dot com company at the time
00:14:22:01:23:45 is the device and 10 its port
std::vector and a::b are names in code with 2 parts
rows 100 200 300 400 500 add up to 1500
23904712 and 47369625 are counters
| 12 | 34 | 56 | 78 |
1. first 2. second 3. third
9.5. und 10.5. sind frei
""".strip().split("\n")

_MARKED = re.compile(r"\{(email|ip|card|phone):([^{}]+)\}")


def labelled_sentences() -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Each sentence without its braces, and ``(kind, start, end)`` of what stood in them."""
    out = []
    for sentence in SENTENCES:
        text, spans, done = "", [], 0
        for mark in _MARKED.finditer(sentence):
            text += sentence[done:mark.start()]
            spans.append((mark[1], len(text), len(text) + len(mark[2])))
            text += mark[2]
            done = mark.end()
        out.append((text + sentence[done:], spans))
    return out
