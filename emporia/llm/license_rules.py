"""Signatures of licences and legal notices.

The rules are applied to texts in lower case whose words (letters and digits) are joined by one
space. A line ``== word`` opens the rules for texts that hold this word. Each rule has a grade, a label and a
regular expression: grade 1 is wording of the licence itself, 2 a grant or notice, 3 a name or identifier.
No rule may match more than 60 words. Within a grade, earlier rules take precedence.
"""

RULES = """
== permission
1 mit permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
1 isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
1 isc permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
1 hpnd permission to use copy modify (and )?distribute (and sell )?this software and its documentation for any purpose (and without fee )?is hereby granted
1 x11 except as contained in this notice the name of .{1,80}? shall not be used in advertising .{0,60}?without prior written (authorization|permission)
1 postgresql permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
1 ofl-1.1 permission is hereby granted free of charge to any person obtaining a copy of the font software
1 bsl-1.0 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
1 unicode permission is hereby granted free of charge to any person obtaining a copy of (the )?unicode data files
1 mit-0 permission is hereby granted free of charge to any person obtaining a copy of this software .{0,300}?without restriction .{0,200}?to permit persons to whom the software is furnished to do so the software is provided
2 all-rights-reserved no part of this (publication|book|document|work) may be reproduced .{0,160}?without (the )?(prior )?(written )?permission
2 permission-required (re)?printed (here )?(with|by) (kind )?permission (of|from)
2 permission-required (may not|must not|cannot) be (copied|reproduced|distributed|republished) without (express |prior |written )*permission
== redistribution
1 bsd-3-clause redistribution and use in source and binary forms .{0,350}?neither the name of
1 bsd-2-clause redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
1 bsd-2-clause redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
1 apache-1.1 redistribution and use in source and binary forms .{0,350}?apache software foundation
2 no-redistribution redistribution (of this .{1,30}? )?is (strictly )?(prohibited|forbidden|not permitted)
== redistributions
1 bsd-2-clause redistributions in binary form must reproduce the above copyright notice
== endorse
1 bsd-3-clause neither the name of .{1,120}? nor the names of its contributors may be used to endorse or promote products
== advertising
1 bsd-4-clause all advertising materials mentioning features or use of this software must display the following acknowledge?ment
== bsd
2 bsd-3-clause (under|by) (the )?(terms of the )?(3|three) clause bsd licen[sc]e
2 bsd-2-clause (under|by) (the )?(terms of the )?(2|two) clause bsd licen[sc]e
2 bsd (licensed|released|distributed|available|published) under (the )?(a )?(terms of the )?bsd( style)? licen[sc]e
3 bsd-3-clause bsd 3 clause|(new|modified|revised) bsd licen[sc]e|(3|three) clause bsd
3 bsd-2-clause bsd 2 clause|(simplified|freebsd) (bsd )?licen[sc]e|(2|two) clause bsd
3 bsd-4-clause bsd 4 clause|original bsd licen[sc]e|(4|four) clause bsd
3 0bsd (0|zero) clause bsd|bsd zero clause
3 bsd bsd( style| type| like)? licen[sc]e
== 0bsd
3 0bsd 0bsd
== mit
2 mit (licensed|released|distributed|available|published|provided) under (the )?(terms of the )?mit( x11| expat)? licen[sc]e
2 mit under (the )?(terms of the )?mit( x11| expat)? licen[sc]e
2 mit spdx license identifier mit
2 mit (use of this (source code|software) is )?governed by (an |the )?mit( style)? licen[sc]e
3 mit-0 mit no attribution|mit 0 licen[sc]e
3 mit (the )?mit( x11| expat| style)? licen[sc]e
3 mit licen[sc]e mit|licen[sc]ed mit
== expat
3 mit expat licen[sc]e
== apache
1 apache-2 licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
1 apache-2 apache license version 2 0 january 2004
2 apache-2 (licensed|released|distributed|available|published|provided) under (the )?(terms of the )?apache (software )?licen[sc]e (version |v)?2( 0)?
2 apache-2 spdx license identifier apache 2 0
3 apache-2 apache (software )?licen[sc]e,? (version |v)?2( 0)?
3 apache-2 apache 2( 0)?( licen[sc]e)?
3 apache-2 apache v2
3 apache-1.1 apache (software )?licen[sc]e (version |v)?1 1
3 apache-1.0 apache (software )?licen[sc]e (version |v)?1 0
3 apache apache (software )?licen[sc]e
== asl
3 apache-2 asl (version )?2( 0)?
== gnu
1 gpl-3 gnu general public license version 3 29 june 2007
1 gpl-2 gnu general public license version 2 june 1991
1 gpl-3-or-later under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or (at your option )?any later version
1 gpl-2-or-later under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or (at your option )?any later version
1 gpl-2 under the terms of the gnu general public license (version 2 )?as published by the free software foundation( version 2)?
1 lgpl-2.1-or-later under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or (at your option )?any later version
1 lgpl-3-or-later under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or (at your option )?any later version
1 lgpl-2-or-later under the terms of the gnu library general public license as published by the free software foundation either version 2 of the license or (at your option )?any later version
1 agpl-3-or-later under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or (at your option )?any later version
1 gfdl permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
2 agpl-3 gnu affero general public licen[sc]e (version |v)?3
2 lgpl-3 gnu lesser general public licen[sc]e (version |v)?3
2 lgpl-2.1 gnu lesser general public licen[sc]e (version |v)?2 1
2 lgpl-2 gnu (library|lesser) general public licen[sc]e (version |v)?2
2 gpl-3 gnu (general public licen[sc]e|gpl) (version |v)?3
2 gpl-2 gnu (general public licen[sc]e|gpl) (version |v)?2
2 gpl-1 gnu general public licen[sc]e (version |v)?1
3 agpl gnu (affero general public licen[sc]e|agpl)
3 lgpl gnu (lesser|library) general public licen[sc]e|gnu lgpl
3 gfdl gnu free documentation licen[sc]e|gnu fdl
3 gpl gnu general public licen[sc]e|gnu gpl|gnu public licen[sc]e
== gpl
2 gpl-3-or-later gpl 3 0 or later|gpl ?v?3 or (any )?later
2 gpl-2-or-later gpl 2 0 or later|gpl ?v?2 or (any )?later
2 gpl-3 gpl 3 0( only)?|gpl (version |v)?3
2 gpl-2 gpl 2 0( only)?|gpl (version |v)?2
3 gpl (under|by) (the )?gpl|gpl licen[sc]ed?
== gplv3
3 gpl-3 gplv3
== gplv2
3 gpl-2 gplv2
== lgpl
2 lgpl-3 lgpl 3 0( only| or later)?|lgpl (version |v)?3
2 lgpl-2.1 lgpl (version |v)?2 1( only| or later)?
3 lgpl (under|by) (the )?lgpl|lgpl licen[sc]ed?
== lgplv3
3 lgpl-3 lgplv3
== agpl
2 agpl-3 agpl 3 0( only| or later)?|agpl (version |v)?3
3 agpl (under|by) (the )?agpl|agpl licen[sc]ed?
== agplv3
3 agpl-3 agplv3
== affero
3 agpl affero (general public )?licen[sc]e
== mozilla
1 mpl-2 this source code form is subject to the terms of the mozilla public license v 2 0
1 mpl-1.1 the contents of this file are subject to the mozilla public license version 1 1
2 mpl-2 mozilla public licen[sc]e (version |v ?)?2( 0)?
2 mpl-1.1 mozilla public licen[sc]e (version |v ?)?1 1
3 mpl mozilla public licen[sc]e
== mpl
3 mpl-2 mpl (version |v)?2( 0)?
3 mpl-1.1 mpl (version |v)?1 1
== eclipse
2 epl-2 eclipse public licen[sc]e (version |v ?)?2( 0)?
2 epl-1 eclipse public licen[sc]e (version |v ?)?1( 0)?
3 edl-1 eclipse distribution licen[sc]e
3 epl eclipse public licen[sc]e
== epl
3 epl-2 epl (version |v)?2( 0)?
3 epl-1 epl (version |v)?1( 0)?
== cddl
3 cddl-1.1 cddl (version |v)?1 1
3 cddl-1.0 cddl( (version |v)?1 0)?
== common
3 cddl-1.0 common development and distribution licen[sc]e
3 cpl-1.0 common public licen[sc]e
== commons
1 cc-by-nc-nd this work is licensed under (a |the )?creative commons attribution non ?commercial no ?deriv(ative)?s
1 cc-by-nc-sa this work is licensed under (a |the )?creative commons attribution non ?commercial share ?alike
1 cc-by-nc this work is licensed under (a |the )?creative commons attribution non ?commercial
1 cc-by-nd this work is licensed under (a |the )?creative commons attribution no ?deriv(ative)?s
1 cc-by-sa this work is licensed under (a |the )?creative commons attribution share ?alike
1 cc-by this work is licensed under (a |the )?creative commons attribution
2 cc-by-nc-nd creative commons attribution non ?commercial no ?deriv(ative)?s
2 cc-by-nc-sa creative commons attribution non ?commercial share ?alike
2 cc-by-nc creative commons attribution non ?commercial
2 cc-by-nd creative commons attribution no ?deriv(ative)?s
2 cc-by-sa creative commons attribution share ?alike
2 cc-by creative commons attribution
2 cc0 creative commons (zero|cc0|public domain)
3 creative-commons (a |the )?creative commons licen[sc]e
3 commons-clause commons clause (license )?(condition|restriction)
== creativecommons
2 cc-by-nc-nd creativecommons org licenses by nc nd
2 cc-by-nc-sa creativecommons org licenses by nc sa
2 cc-by-nc creativecommons org licenses by nc
2 cc-by-nd creativecommons org licenses by nd
2 cc-by-sa creativecommons org licenses by sa
2 cc-by creativecommons org licenses by
2 cc0 creativecommons org publicdomain zero
== cc
2 cc-by-nc-nd cc by nc nd( [1-4] [05])?
2 cc-by-nc-sa cc by nc sa( [1-4] [05])?
2 cc-by-nc cc by nc( [1-4] [05])?
2 cc-by-nd cc by nd( [1-4] [05])?
2 cc-by-sa cc by sa( [1-4] [05])?
2 cc-by cc by [1-4] [05]|(under|licen[sc]e) cc by
2 cc0 cc 0( 1 0)?
== cc0
2 cc0 cc0( 1 0)?( universal)?
== domain
1 unlicense this is free and unencumbered software released into the public domain
1 public-domain (has been|is hereby|was) (dedicated|released|placed) (to|in|into) the public domain
2 public-domain (in|into|to) the public domain
3 public-domain public domain (work|dedication|mark)
== unlicense
3 unlicense (the )?unlicense
== wtfpl
3 wtfpl wtfpl
== want
1 wtfpl you just do what the fuck you want to
== zlib
2 zlib (under|by) (the )?(terms of the )?zlib( libpng)? licen[sc]e
3 zlib zlib( libpng)? licen[sc]e
== altered
1 zlib altered source versions must be plainly marked as such and must not be misrepresented as being the original software
== boost
1 bsl-1.0 distributed under the boost software license version 1 0
3 bsl-1.0 boost software licen[sc]e
== isc
2 isc (under|by) (the )?(terms of the )?isc licen[sc]e
3 isc isc licen[sc]e
== artistic
3 artistic-2 artistic licen[sc]e (version |v)?2( 0)?
3 artistic-1 artistic licen[sc]e( (version |v)?1 0)?
== perl
2 perl under the same terms as perl( itself)?
== python
3 python python software foundation licen[sc]e|python licen[sc]e
== psf
3 python psf licen[sc]e( (version )?2)?
== php
3 php-3.01 php licen[sc]e( (version )?3 01?)?
== openssl
3 openssl openssl (and ssleay )?licen[sc]e
== ruby
3 ruby ruby licen[sc]e|under the same terms as ruby
== font
2 ofl-1.1 sil open font licen[sc]e (version )?1 1
3 ofl-1.1 (sil )?open font licen[sc]e
== ofl
3 ofl-1.1 ofl 1 1
== database
3 odbl open database licen[sc]e
3 odc-by open data commons attribution
== odbl
3 odbl odbl( 1 0)?
== data
3 odc-by open data commons attribution licen[sc]e
3 pddl public domain dedication and licen[sc]e
3 cdla-permissive community data license agreement permissive
3 cdla-sharing community data license agreement sharing
== government
2 ogl-3 open government licen[sc]e (version |v)?3( 0)?
3 ogl open government licen[sc]e
== etalab
3 etalab-2 licence ouverte|etalab (open )?licen[sc]e
== union
3 eupl-1.2 european union public licen[sc]e
== eupl
3 eupl-1.2 eupl( (version |v)?1 [012])?
== cecill
3 cecill cecill( [bc])?( licen[sc]e)?
== microsoft
3 ms-pl microsoft public licen[sc]e
3 ms-rl microsoft reciprocal licen[sc]e
3 microsoft-eula microsoft software license terms
== ibm
3 ipl-1.0 ibm public licen[sc]e
== apple
3 apsl-2 apple public source licen[sc]e
== nasa
3 nasa-1.3 nasa open source agreement
== academic
3 afl-3 academic free licen[sc]e
3 academic-use (for )?(academic|research) (use|purposes) only
== osl
3 osl-3 osl( (version |v)?3 0)?
== business
2 busl-1.1 business source licen[sc]e( (version )?1 1)?
== server
2 sspl-1 server side public licen[sc]e
== sspl
3 sspl-1 sspl( (version |v)?1( 0)?)?
== elastic
2 elastic-2 elastic licen[sc]e( (version )?2( 0)?)?
== llama
2 llama llama (2 |3 |3 1 )?community licen[sc]e( agreement)?
== openrail
2 openrail (creativeml |bigscience |bigcode )?openrail( m| d| s)?
== rail
2 openrail (bigscience )?(open )?rail( m)? licen[sc]e
== gemma
3 gemma gemma (terms of use|licen[sc]e)
== rights
1 all-rights-reserved copyright .{1,80}? all rights reserved
2 all-rights-reserved all rights (are )?reserved
2 some-rights-reserved some rights reserved
2 no-rights-reserved no rights reserved
== reservados
2 all-rights-reserved todos los derechos reservados
== vorbehalten
2 all-rights-reserved alle rechte vorbehalten
== droits
2 all-rights-reserved tous droits réservés
== proprietary
2 proprietary (this (software|document|file|information) is )?(confidential and )?proprietary (and confidential )?(information|property|to|software)
== confidential
2 proprietary (strictly )?confidential (and proprietary|do not distribute)
== commercial
2 non-commercial (for )?non commercial (use|purposes) only
2 non-commercial (may not|must not) be used for commercial purposes
2 non-commercial not for commercial use
2 commercial commercial licen[sc]e (is )?(required|available)
== noncommercial
2 non-commercial (for )?noncommercial (use|purposes)( only)?
2 polyform-nc polyform noncommercial licen[sc]e
== personal
2 personal-use for (your )?personal use only
== training
2 no-training (may not|must not|shall not) be used (for|to) (the )?(training|train) .{0,40}?(models?|systems?|ai)
== mining
2 no-training (text and )?data mining .{0,60}?(is |are )?(prohibited|reserved|not permitted)
== eula
3 eula (this )?eula( agreement)?
== user
2 eula end user licen[sc]e agreement
== terms
3 terms-of-use subject to (our|the) terms (of (use|service)|and conditions)
== spdx
3 spdx spdx license identifier [a-z0-9]+
== warranty
2 as-is (is |are )?provided as is without (any )?warranty of any kind
== licencia
3 unnamed-license (bajo|con) (la |una )?licencia [a-z0-9]+
== lizenz
3 unnamed-license (unter|mit) (der |einer )?[a-z0-9]+ lizenz
== license
3 unnamed-license (licensed|released|distributed|available) under (the |a |an )?[a-z0-9]+ license
== licence
3 unnamed-license (licensed|released|distributed|available) under (the |a |an )?[a-z0-9]+ licence
"""
