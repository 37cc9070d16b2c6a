"""Signatures of licences, as ordered rules of regular expressions.

All patterns are matched against text in lower case. A blank in a pattern
stands for anything that separates words, and ``@`` for what may stand before a
version number. Keywords begin where a
word does and have one blank for each such gap.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A pattern is only tried where ``keyword`` occurs; the higher ``priority`` wins."""

    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    priority: int
    score: float


#: Phrases that are reported wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, keyword and name of each licence.
NAMES = r"""
0bsd | bsd | (?:zero[- ]clause bsd|bsd zero[- ]clause)
0bsd | 0bsd | 0bsd
aal | attribution assurance | attribution assurance licen[sc]e
afl-2.1 | academic free | academic free licen[sc]e@2\.1
afl-3.0 | academic free | academic free licen[sc]e(?: version 3(?:\.0)?)?
agpl | agpl | (?:gnu )?agpl
agpl-3.0 | affero | (?:gnu )?affero general public licen[sc]e(?: version 3(?:\.0)?)?
agpl-3.0 | agpl | (?:gnu )?agpl@3(?:\.0)?
aladdin | aladdin | aladdin free public licen[sc]e
apache | apache | apache(?: software)? licen[sc]ed?
apache-1.0 | apache | apache(?: software)? licen[sc]e@1\.0
apache-1.1 | apache | apache(?: software)? licen[sc]e(?: version)? 1\.1
apache-2.0 | apache | apache(?: software)? licen[sc]e(?: version)? 2(?:\.0)?
apache-2.0 | apache | apache@2\.0
apache-2.0 | apache | apache(?: software)? licen[sc]e ?v2(?:\.0)?
apache-2.0 | apache | apache 2 licen[sc]e
apache-2.0 | asl | asl ?2\.0
apl-1.0 | adaptive public | adaptive public licen[sc]e
apsl-2.0 | apple public | apple public source licen[sc]e
apsl-2.0 | apsl | apsl
arphic-1999 | arphic | arphic public licen[sc]e
artistic | artistic | artistic licen[sc]e
artistic-1.0 | artistic | artistic licen[sc]e(?: version)? 1(?:\.0)?
artistic-1.0-perl | same terms as perl | (?:under )?the same terms as perl(?: itself)?
artistic-2.0 | artistic | artistic licen[sc]e(?: version)? 2(?:\.0)?
beerware | beer | (?:the )?beer ?ware licen[sc]e
bigcode-openrail-m | bigcode | bigcode open ?rail m(?: licen[sc]e)?
bigscience-bloom-rail-1.0 | bigscience | bigscience(?: bloom)? rail(?: licen[sc]e)?
bitstream-vera | bitstream vera | bitstream vera(?: fonts?)? (?:licen[sc]e|copyright)
bittorrent-1.1 | bittorrent | bittorrent open source licen[sc]e
blueoak-1.0.0 | blue oak | blue oak model licen[sc]e
bsd | bsd | bsd(?: style| type| like)? licen[sc]ed?
bsd | berkeley software | berkeley software distribution licen[sc]e
bsd-1-clause | bsd | (?:bsd 1 clause|1 clause bsd|one clause bsd)(?: licen[sc]e)?
bsd-2-clause | bsd | (?:bsd 2[- ]clause|2[- ]clause bsd|simplified bsd) licen[sc]e
bsd-2-clause | freebsd | freebsd licen[sc]e
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|two clause bsd|bsd two clause|simplified bsd)
bsd-2-clause-patent | patent | bsd 2 clause plus patent(?: licen[sc]e)?
bsd-3-clause | bsd | (?:bsd 3[- ]clause|3[- ]clause bsd|new bsd|modified bsd|revised bsd) licen[sc]e
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|three clause bsd|bsd three clause|new bsd|modified bsd|revised bsd)
bsd-3-clause-clear | clear | (?:bsd 3 clause clear|clear bsd)(?: licen[sc]e)?
bsd-4-clause | bsd | (?:bsd 4[- ]clause|4[- ]clause bsd|original bsd|old bsd) licen[sc]e
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|four clause bsd|bsd four clause)
bsl-1.0 | boost | boost software licen[sc]e
bsl-1.0 | boost licen | boost licen[sc]e
busl-1.1 | business source | business source licen[sc]e
busl-1.1 | busl | busl(?: 1\.1)?
catosl-1.1 | trusted open source | computer associates trusted open source licen[sc]e
cc-by | cc by | cc by
cc-by | creative commons attribution | creative commons attribution(?: licen[sc]e)?
cc-by-2.0 | cc by 2 0 | cc by 2\.0
cc-by-2.0 | creative commons attribution 2 0 | creative commons attribution 2\.0
cc-by-2.5 | cc by 2 5 | cc by 2\.5
cc-by-2.5 | creative commons attribution 2 5 | creative commons attribution 2\.5
cc-by-3.0 | creative commons attribution | creative commons attribution 3\.0
cc-by-3.0 | cc by 3 0 | cc by 3\.0
cc-by-4.0 | creative commons attribution | creative commons attribution 4\.0
cc-by-4.0 | cc by 4 0 | cc by 4\.0
cc-by-4.0 | licenses by 4 0 | creativecommons org licenses by 4\.0
cc-by-nc | cc by nc | cc by nc
cc-by-nc | creative commons attribution non | creative commons attribution non commercial
cc-by-nc | creative commons attribution noncommercial | creative commons attribution noncommercial
cc-by-nc-3.0 | cc by nc 3 0 | cc by nc 3\.0
cc-by-nc-4.0 | creative commons attribution | creative commons attribution[- ]non ?commercial 4\.0
cc-by-nc-4.0 | cc by nc 4 0 | cc by nc 4\.0
cc-by-nc-4.0 | licenses by nc 4 0 | creativecommons org licenses by nc 4\.0
cc-by-nc-nd | cc by nc nd | cc by nc nd
cc-by-nc-nd-3.0 | cc by nc nd 3 0 | cc by nc nd 3\.0
cc-by-nc-nd-4.0 | cc by nc nd 4 0 | cc by nc nd 4\.0
cc-by-nc-nd-4.0 | licenses by nc nd 4 0 | creativecommons org licenses by nc nd 4\.0
cc-by-nc-nd-4.0 | creative commons attribution non | creative commons attribution non ?commercial no ?deriv(?:ative)?s 4\.0
cc-by-nc-sa | cc by nc sa | cc by nc sa
cc-by-nc-sa-3.0 | cc by nc sa 3 0 | cc by nc sa 3\.0
cc-by-nc-sa-4.0 | creative commons attribution | creative commons attribution[- ]non ?commercial[- ]share ?alike 4\.0
cc-by-nc-sa-4.0 | cc by nc sa 4 0 | cc by nc sa 4\.0
cc-by-nc-sa-4.0 | licenses by nc sa 4 0 | creativecommons org licenses by nc sa 4\.0
cc-by-nd | cc by nd | cc by nd
cc-by-nd-3.0 | cc by nd 3 0 | cc by nd 3\.0
cc-by-nd-4.0 | creative commons attribution | creative commons attribution[- ]no ?derivatives 4\.0
cc-by-nd-4.0 | cc by nd 4 0 | cc by nd 4\.0
cc-by-nd-4.0 | licenses by nd 4 0 | creativecommons org licenses by nd 4\.0
cc-by-sa | cc by sa | cc by sa
cc-by-sa | creative commons attribution share | creative commons attribution share ?alike
cc-by-sa-2.0 | cc by sa 2 0 | cc by sa 2\.0
cc-by-sa-2.5 | cc by sa 2 5 | cc by sa 2\.5
cc-by-sa-3.0 | creative commons attribution | creative commons attribution[- ]share ?alike 3\.0
cc-by-sa-3.0 | cc by sa 3 0 | cc by sa 3\.0
cc-by-sa-3.0 | licenses by sa 3 0 | creativecommons org licenses by sa 3\.0
cc-by-sa-4.0 | creative commons attribution | creative commons attribution[- ]share ?alike 4\.0
cc-by-sa-4.0 | cc by sa 4 0 | cc by sa 4\.0
cc-by-sa-4.0 | licenses by sa 4 0 | creativecommons org licenses by sa 4\.0
cc0-1.0 | cc0 | cc0(?: 1\.0)?(?: universal)?
cc0-1.0 | publicdomain zero | creativecommons org publicdomain zero 1\.0
cc0-1.0 | creative commons zero | creative commons zero(?: licen[sc]e)?
cddl | cddl | cddl
cddl-1.0 | common development | common development and distribution licen[sc]e
cddl-1.0 | cddl | cddl@1\.0
cddl-1.1 | cddl | cddl@1\.1
cdla-permissive-1.0 | community data | community data licen[sc]e agreement permissive@1\.0
cdla-permissive-2.0 | community data | community data licen[sc]e agreement permissive@2\.0
cdla-sharing-1.0 | community data | community data licen[sc]e agreement sharing
cecill-2.1 | cecill | cecill(?: free software)? licen[sc]e(?: agreement)?
cecill-b | cecill b | cecill b(?: licen[sc]e)?
cecill-c | cecill c | cecill c(?: licen[sc]e)?
cern-ohl | cern | cern open hardware licen[sc]e
cern-ohl-p-2.0 | cern | cern ohl p(?: 2\.0)?
cern-ohl-s-2.0 | cern | cern ohl s(?: 2\.0)?
cern-ohl-w-2.0 | cern | cern ohl w(?: 2\.0)?
clartistic | clarified artistic | clarified artistic licen[sc]e
cnri-python | cnri | cnri(?: python| open source gpl compatible)? licen[sc]e
commons-clause | commons clause | commons clause(?: licen[sc]e condition)?
condor-1.1 | condor public | condor public licen[sc]e
cpal-1.0 | common public attribution | common public attribution licen[sc]e
cpl-1.0 | common public | common public licen[sc]e
cpol-1.02 | code project | code project open licen[sc]e
creativeml-openrail-m | creativeml | creativeml open ?rail m(?: licen[sc]e)?
cua-opl-1.0 | cua office | cua office public licen[sc]e
curl | curl licen | curl licen[sc]e
d-fsl-1.0 | deutsche freie | deutsche freie software lizenz
ecl-2.0 | educational | educational community licen[sc]e
efl-2.0 | eiffel | eiffel forum licen[sc]e
egenix | egenix | egenix(?: com)? public licen[sc]e
elastic-2.0 | elastic licen | elastic licen[sc]e(?:@2(?:\.0)?)?
entessa | entessa | entessa public licen[sc]e
epl | eclipse public | eclipse public licen[sc]e
epl-1.0 | eclipse | eclipse public licen[sc]e(?: version| v)? ?1\.0
epl-1.0 | epl | epl@1\.0
epl-2.0 | eclipse | eclipse public licen[sc]e(?: version| v)? ?2\.0
epl-2.0 | epl | epl@2\.0
erlpl-1.1 | erlang public | erlang public licen[sc]e
etalab-2.0 | etalab | etalab open licen[sc]e
eudatagrid | datagrid | eu datagrid software licen[sc]e
eupl | eupl | eupl
eupl-1.1 | eupl | eupl@1\.1
eupl-1.2 | european | european union public licen[sc]e
eupl-1.2 | eupl | eupl@1\.2
frameworx-1.0 | frameworx | frameworx open licen[sc]e
freeimage | freeimage | freeimage public licen[sc]e
ftl | freetype | freetype(?: project)? licen[sc]e
gfdl | gfdl | (?:gnu )?gfdl
gfdl-1.1 | free documentation | (?:gnu )?free documentation licen[sc]e@1\.1
gfdl-1.2 | free documentation | (?:gnu )?free documentation licen[sc]e@1\.2
gfdl-1.3 | documentation | (?:gnu )?free documentation licen[sc]e
glide | glide | 3dfx glide(?: source code general public)? licen[sc]e
gpl | gpl | (?:gnu )?gpl(?: licen[sc]ed?)?
gpl | general public | (?:gnu )?general public licen[sc]e
gpl | gnu public | gnu public licen[sc]e
gpl-1.0 | general public | (?:gnu )?general public licen[sc]e(?: as published by the free software foundation)?(?: either)?(?: version| v) ?1
gpl-1.0 | gpl | (?:gnu )?gpl@1(?:\.0)?
gpl-2.0 | general public | (?:gnu )?general public licen[sc]e(?: as published by the free software foundation)?(?: either)?(?: version| v) ?2
gpl-2.0 | gpl | (?:gnu )?gpl@2(?:\.0)?
gpl-2.0 | version 2 of the | version 2 of the (?:gnu )?(?:gpl|general public licen[sc]e)
gpl-2.0 | gnu public | gnu public licen[sc]e@2(?:\.0)?
gpl-3.0 | general public | (?:gnu )?general public licen[sc]e(?: as published by the free software foundation)?(?: either)?(?: version| v) ?3
gpl-3.0 | gpl | (?:gnu )?gpl@3(?:\.0)?
gpl-3.0 | version 3 of the | version 3 of the (?:gnu )?(?:gpl|general public licen[sc]e)
gpl-3.0 | gnu public | gnu public licen[sc]e@3(?:\.0)?
gust-font | gust font | gust font licen[sc]e
hpnd | historical permission | historical permission notice and disclaimer
icu | icu | icu licen[sc]e
ijg | jpeg | independent jpeg group licen[sc]e
imagemagick | imagemagick | imagemagick licen[sc]e
info-zip | info zip | info zip licen[sc]e
intel | intel open | intel open source licen[sc]e
interbase-1.0 | interbase | interbase public licen[sc]e
ipa | ipa font | ipa font licen[sc]e
ipl-1.0 | ibm | ibm public licen[sc]e
isc | isc | isc licen[sc]e
isc | isc | isc licen[sc]ed
jasper-2.0 | jasper | jasper licen[sc]e
json | json licen | json licen[sc]e
lal-1.3 | free art | free art licen[sc]e
lal-1.3 | art libre | licence art libre
lgpl | lgpl | (?:gnu )?lgpl(?: licen[sc]ed?)?
lgpl | lesser general | (?:gnu )?lesser general public licen[sc]e
lgpl-2.0 | library | (?:gnu )?library general public licen[sc]e
lgpl-2.0 | lgpl | (?:gnu )?lgpl@2(?:\.0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[sc]e(?: version| v) ?2\.1
lgpl-2.1 | lgpl | (?:gnu )?lgpl@2\.1
lgpl-2.1 | lesser general | (?:gnu )?lesser general public licen[sc]e as published by the free software foundation(?: either)? version 2\.1
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[sc]e(?: version| v) ?3
lgpl-3.0 | lgpl | (?:gnu )?lgpl@3(?:\.0)?
lgpl-3.0 | lesser general | (?:gnu )?lesser general public licen[sc]e as published by the free software foundation(?: either)? version 3
libpng-2.0 | libpng | libpng licen[sc]e
libtiff | libtiff | libtiff licen[sc]e
llama2 | llama 2 community | llama 2 community licen[sc]e(?: agreement)?
llama3 | llama 3 community | (?:meta )?llama 3 community licen[sc]e(?: agreement)?
lpl-1.02 | lucent public | lucent public licen[sc]e
lppl | lppl | lppl
lppl-1.3c | latex | latex project public licen[sc]e
lppl-1.3c | lppl | lppl@1\.3c?
miros | miros | miros licen[sc]e
mit | mit licen | mit licen[sc]e
mit | expat | expat licen[sc]e
mit | mit licen | mit licen[sc]ed
mit | mit style | mit style licen[sc]e
mit | under the mit | (?:licen[sc]ed|released|distributed|available|published) under the mit
mit | mit x11 | mit x11(?: licen[sc]e)?
mit-0 | mit no attribution | mit no attribution(?: licen[sc]e)?
motosoto | motosoto | motosoto(?: open source)? licen[sc]e
mpl | mozilla public | mozilla public licen[sc]e
mpl-1.0 | mozilla public | mozilla public licen[sc]e@1\.0
mpl-1.1 | mozilla | mozilla public licen[sc]e(?: version| v)? ?1\.1
mpl-1.1 | mpl | mpl@1\.1
mpl-2.0 | mozilla | mozilla public licen[sc]e(?: version| v)? ?2\.0
mpl-2.0 | mpl | mpl@2(?:\.0)?
ms-lpl | microsoft limited | microsoft limited public licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
ms-pl | ms pl | ms pl
ms-rl | microsoft | microsoft reciprocal licen[sc]e
ms-rl | ms rl | ms rl
mulanpsl-2.0 | mulan | mulan permissive software licen[sc]e
mulanpubl-2.0 | mulan public | mulan public licen[sc]e
nasa-1.3 | nasa open | nasa open source agreement
naumen | naumen | naumen public licen[sc]e
ncsa | illinois | university of illinois(?: ncsa)? open source licen[sc]e
ncsa | ncsa | (?:uiuc )?ncsa(?: open source)? licen[sc]e
ngpl | nethack | nethack general public licen[sc]e
nlod-1.0 | norwegian licen | norwegian licen[sc]e for open government data
nokia | nokia | nokia open source licen[sc]e
nosl | netizen | netizen open source licen[sc]e
npl-1.1 | netscape public | netscape public licen[sc]e
nposl-3.0 | non profit open | non profit open software licen[sc]e
ntp | ntp licen | ntp licen[sc]e
oclc-2.0 | oclc | oclc research public licen[sc]e
odbl-1.0 | database | open (?:data commons open )?database licen[sc]e
odbl-1.0 | odbl | odbl
odc-by-1.0 | open data commons attribution | open data commons attribution licen[sc]e
odc-by-1.0 | odc by | odc by
ofl-1.1 | font | (?:sil )?open font licen[sc]e
ofl-1.1 | ofl | (?:sil )?ofl@1\.1
ogl-uk-3.0 | open government licen | open government licen[sc]e(?:@3\.0)?
ogtsl | open group test | open group test suite licen[sc]e
oldap-2.8 | openldap | openldap public licen[sc]e
openssl | openssl | openssl licen[sc]e
opl-1.0 | open public licen | open public licen[sc]e
opubl-1.0 | open publication | open publication licen[sc]e
oset-pl-2.1 | oset | oset(?: foundation)? public licen[sc]e
osl-3.0 | open software | open software licen[sc]e(?: version)? 3(?:\.0)?
parity-7.0.0 | parity public | parity public licen[sc]e
pddl-1.0 | public domain dedication | public domain dedication and licen[sc]e
pddl-1.0 | pddl | pddl
php-3.01 | php | php licen[sc]e
polyform-noncommercial-1.0.0 | polyform noncommercial | polyform noncommercial licen[sc]e
polyform-small-business-1.0.0 | polyform small | polyform small business licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
prosperity-3.0.0 | prosperity public | prosperity public licen[sc]e
psf-2.0 | psf | psf licen[sc]e
python-2.0 | python licen | python licen[sc]e
python-2.0 | python software foundation | python software foundation licen[sc]e
qpl-1.0 | q public | q public licen[sc]e
rpl-1.5 | reciprocal public | reciprocal public licen[sc]e
rpsl-1.0 | realnetworks | realnetworks public source licen[sc]e
rscpl | ricoh | ricoh source code public licen[sc]e
ruby | ruby licen | ruby licen[sc]e
sgi-b-2.0 | sgi free | sgi free software licen[sc]e b
simpl-2.0 | simple public | simple public licen[sc]e
sissl | sun industry | sun industry standards source licen[sc]e
sleepycat | sleepycat | sleepycat(?: public)? licen[sc]e
spl-1.0 | sun public | sun public licen[sc]e
sspl-1.0 | server side | server side public licen[sc]e
sspl-1.0 | sspl | sspl(?:@1(?:\.0)?)?
sugarcrm-1.1.3 | sugarcrm | sugarcrm public licen[sc]e
tcl | tcl | tcl(?: tk)? licen[sc]e
ubuntu-font-1.0 | ubuntu font | ubuntu font licen[sc]e
unicode-3.0 | unicode licen | unicode licen[sc]e(?:@3| agreement)?
unlicense | unlicense | unlicense
upl-1.0 | universal permissive | universal permissive licen[sc]e
vim | vim | vim licen[sc]e
vostrom | vostrom | vostrom public licen[sc]e
vsl-1.0 | vovida | vovida software licen[sc]e
w3c | w3c | w3c(?: software(?: notice and)?)? licen[sc]e
watcom-1.0 | watcom | (?:sybase )?open watcom public licen[sc]e
wtfpl | want | do what the f[a-z*]+ you want to public licen[sc]e
wtfpl | wtfpl | wtfpl
wxwindows | wxwi | (?:wxwindows|wxwidgets)(?: library)? licen[sc]e
x11 | x11 | x11 licen[sc]e
xfree86-1.1 | xfree86 | xfree86(?: project)? licen[sc]e
xnet | x net licen | x net licen[sc]e
ypl-1.1 | yahoo | yahoo public licen[sc]e
zend-2.0 | zend | zend(?: engine)? licen[sc]e
zimbra-1.3 | zimbra | zimbra public licen[sc]e
zlib | zlib | zlib(?: libpng)? licen[sc]e
zpl-2.1 | zope | zope public licen[sc]e
"""

#: Label, keyword and a telling sentence of licence texts and notices.
SENTENCES = r"""
mit | permission | permission is hereby granted free of charge to any person obtaining a copy
isc | permission | permission to use copy modify and(?: or)? distribute this software for any purpose
bsd-3-clause | contributors | neither the name of .{1,80}? nor the names of its contributors may be used
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
zlib | misrepresented | the origin of this software must not be misrepresented
bsl-1.0 | permission | permission is hereby granted free of charge to any person or organization obtaining a copy
unlicense | unencumbered | this is free and unencumbered software released into the public domain
public-domain | the public domain | (?:released|placed|dedicated) (?:into|in|to) the public domain
all-rights-reserved | all rights reserved | all rights reserved
proprietary | proprietary | (?:proprietary and confidential|confidential and proprietary)
copyleft | copyleft | copyleft
agpl-3.0 | remote network interaction | remote network interaction use with the gnu general public license
apache-2.0 | warranties or conditions | without warranties or conditions of any kind either express or implied see the license for the specific language
apache-2.0 | grant of patent license | grant of patent license subject to the terms and conditions of this license
apache | apache software foundation | this product includes software developed (?:by|at) the apache software foundation
artistic-1.0 | semblance of artistic | maintains some semblance of artistic control over the development of the package
artistic-2.0 | standard version | you are permitted to use the standard version and create and use modified versions
beerware | buy me a beer | you can buy me a beer in return
blueoak-1.0.0 | contributor licenses you | each contributor licenses you to do everything with this software
bsd | retain the above copyright | redistributions of source code must retain the above copyright notice
bsd | reproduce the above copyright | redistributions in binary form must reproduce the above copyright notice
bsd-3-clause | endorse or promote | may (?:not )?be used to endorse or promote products derived from this software
busl-1.1 | additional use grant | additional use grant
cc0-1.0 | waived all copyright | waived all copyright and related or neighboring rights
cc-by | appropriate credit | you must give appropriate credit provide a link to the license
cc-by-nd | distribute the modified | if you remix transform or build upon the material you may not distribute the modified material
cc-by-sa | same license as the original | distribute your contributions under the same license as the original
cddl-1.0 | common development | the contents of this file are subject to the terms of the common development and distribution license
elastic-2.0 | hosted or managed service | provide the software to third parties as a hosted or managed service
epl | accompanying program is provided | the accompanying program is provided under the terms of this eclipse public license
eupl | european union public | this european union public licence
fair | usage of the works | usage of the works is permitted provided that this instrument is retained with the works
fsfap | copying and distribution | copying and distribution of this file with or without modification are permitted in any medium without royalty
fsful | unlimited permission | the free software foundation gives unlimited permission to copy(?: and or)? distribute(?: and modify)? it
gfdl | invariant sections | with no invariant sections
gpl | hope that it will be useful | distributed in the hope that it will be useful but without any warranty
gpl | guarantee your freedom | guarantee your freedom to share and change
gpl | redistribute it and or modify | this program is free software you can redistribute it and or modify it
hpnd | supporting documentation | that copyright notice and this permission notice appear in supporting documentation
ijg | independent jpeg | this software is based in part on the work of the independent jpeg group
json | good not evil | the software shall be used for good not evil
lgpl | redistribute it and or modify | this library is free software you can redistribute it and or modify it
lppl-1.3c | latex project public | this work may be distributed and or modified under the conditions of the latex project public license
mit | included in all copies | (?:this|the above copyright notice and this) permission notice shall be included in all copies or substantial portions
mpl-1.1 | basis without warranty | software distributed under the license is distributed on an as is basis without warranty of any kind either express or implied see the license for the specific language
mpl-2.0 | source code form is subject | this source code form is subject to the terms of the mozilla public license
ms-pl | accept this license | if you use the software you accept this license if you do not accept the license do not use the software
ncsa | with the software without | to deal with the software without restriction
ofl-1.1 | sold by itself | neither the font software nor any of its individual components in original or modified versions may be sold by itself
openssl | openssl toolkit | (?:developed by the openssl project )?for use in the openssl toolkit
php-3.01 | php software | this product includes php software
postgresql | written agreement | without fee and without a written agreement is hereby granted
python-2.0 | psf hereby grants | psf hereby grants licensee a nonexclusive royalty free world wide license
sleepycat | accompanying software that uses | any accompanying software that uses the (?:db )?software
sspl-1.0 | offering the program as a service | offering the program as a service
unlicense | anyone is free to copy | anyone is free to copy modify publish use compile sell or distribute this software
upl-1.0 | larger work | larger work to which the software is contributed
wtfpl | want to | you just do what the f[a-z*]+ you want to
x11 | x consortium | except as contained in this notice the name of the x consortium
zlib | express or implied warranty | provided as is without any express or implied warranty in no event will the authors be held liable
zlib | altered source versions | altered source versions must be plainly marked as such
public-domain | in the public domain | (?:is|are) in the public domain
public-domain | no copyright | no copyright is claimed
public-domain | disclaims copyright | the author disclaims copyright to this source code
public-domain | no known copyright | no known copyright restrictions
all-rights-reserved | rechte vorbehalten | alle rechte vorbehalten
all-rights-reserved | tous droits | tous droits réservés
all-rights-reserved | todos los derechos | todos los derechos reservados
all-rights-reserved | reproduced | no part of this (?:publication|book|work|document|site) may be reproduced
proprietary | unauthorized copying | unauthorized copying of this (?:file|software|program)
proprietary | trade secret | contains trade secrets
proprietary | end user licen | end user licen[sc]e agreement
non-commercial | use only | for non ?commercial use only
non-commercial | personal use only | for personal use only
"""

#: How a licence is referred to: priority, score and the pattern around its name.
FORMS = (
    (3, 0.7, "{name}"),
    (4, 0.9, "(?:licen[sc]ed|released|distributed|available|published) under(?: the)?(?: terms of)?(?: the)? {name}"),
    (4, 0.8, "licen[sc]e {name}"),
)

_VERSION = "(?: version| ?v)? ?"
_GAP = r"[^0-9a-z\x80-\xff]+"
_EDGES = (r"(?<![0-9a-z\x80-\xff])(?:", r")(?![0-9a-z\x80-\xff])")


def _pattern(text: str) -> re.Pattern[bytes]:
    text = text.replace(" ?", "\0").replace("[- ]", " ").replace(" ", _GAP).replace("\0", f"(?:{_GAP})?")
    return re.compile((_EDGES[0] + text + _EDGES[1]).encode(), re.DOTALL)


def table(text: str) -> list[list[str]]:
    """Rows of label, keyword and pattern."""
    return [line.replace("@", _VERSION).split(" | ") for line in text.strip().splitlines()]


def rules() -> list[Rule]:
    """All rules but the plain phrases, the highest priority first."""
    found = [
        Rule(label, keyword.encode(), _pattern(form.format(name=f"(?:{name})")), priority, score)
        for label, keyword, name in table(NAMES)
        for priority, score, form in FORMS
    ]
    found += [
        Rule(label, b"spdx", _pattern(f"spdx license identifier {re.escape(label)}"), 5, 1.0)
        for label in dict.fromkeys(label for label, _keyword, _name in table(NAMES))
    ]
    found += [Rule(label, keyword.encode(), _pattern(text), 2, 0.6) for label, keyword, text in table(SENTENCES)]
    return sorted(found, key=lambda r: -r.priority)


def phrases() -> list[tuple[str, re.Pattern[bytes]]]:
    return [(label, _pattern(phrase)) for phrase, label in PHRASES.items()]
