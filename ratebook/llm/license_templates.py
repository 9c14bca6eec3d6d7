"""Wordings of common licence notices, with markup for what may vary.

``<<beginOptional>>`` … ``<<endOptional>>`` encloses words that may be absent.
``<<var;words=1-8>>`` stands for that many words of any kind, such as a name or a year.
Capitals, punctuation and line breaks don't count. A label may have several wordings.
"""

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CONDITIONS = BSD_OPENING + """
<<beginOptional>>1<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
<<beginOptional>>2<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
BSD_ADVERTISING = """
<<beginOptional>>3<<endOptional>> All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by <<var;words=1-20>>
"""
BSD_NAMES = """
<<beginOptional>>3<<endOptional>> <<beginOptional>>4<<endOptional>> Neither the name of <<var;words=1-20>> nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<var;words=1-20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;words=1-20>> BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
MIT_OPENING = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
<<beginOptional>>(the Software)<<endOptional>> to deal in the Software without restriction"""
MIT_REST = """
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;words=1-20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

#: Full licences have their whole wording; the labels in ``OPENINGS`` stand for the first sentence of one alone.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 <<beginOptional>>(the License)<<endOptional>>",
    "agpl-3.0": "GNU Affero General Public License <<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 3",
    "bsd-2-clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "bsd-3-clause": BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
    "bsd-4-clause": BSD_CONDITIONS + BSD_ADVERTISING + BSD_NAMES + BSD_DISCLAIMER,
    "bsd-opening": BSD_OPENING,
    "cc-by-4.0": (
        "Licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY 4.0",
        "Licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> Creative Commons Attribution 4.0",
    ),
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0 <<beginOptional>>International<<endOptional>>",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0 <<beginOptional>>International<<endOptional>>",
    "copyright": "Copyright <<beginOptional>>(c)<<endOptional>> <<var;words=1-8>> All rights reserved",
    "gpl-2.0": "GNU General Public License <<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 2",
    "gpl-3.0": "GNU General Public License <<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 3",
    "lgpl": "GNU Lesser General Public License <<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version <<var;words=1-2>>",
    "mit": "Released under the MIT License",
    "mit-opening": MIT_OPENING,
    "mit-text": MIT_OPENING + MIT_REST,
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

OPENINGS = ("bsd-opening", "mit-opening")

#: Phrases that name a licence family wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
