"""Name lists the reports match on.

Every list is an overridable default: each operator that uses one takes it
as an argument.  Matching is exact (case and spaces count) unless a
function says otherwise.
"""

from __future__ import annotations

# Java driver names, parsed by the Java platform rule.
JAVA = (
    "docu-java-driver",
    "docu-java-driver|docu-java-driver-reactivestreams",
    "docu-java-driver|docu-java-driver-rx",
    "docu-java-driver|docu-scala-driver",
    "docu-java-driver|sync",
    "docu-java-driver|legacy",
    "docu-java-driver|async",
    "docu-java-driver|async|docu-java-driver-reactivestreams",
    "docu-java-driver|async|docu-scala-driver",
)

# The one Java name whose platform text also carries a Scala version.
SCALA_DRIVER = "docu-java-driver|docu-scala-driver"

# Python driver names; the object-mapper one is parsed only by the monthly profile.
PYTHON = ("PyDocu", "PyDocu|Motor", "PyDocu|PyDODM")
PYTHON_ODM = "PyDocu|PyDODM"

# Node.js, Ruby, Go, C# and Perl driver names.
NODE = ("nodejs", "nodejs-core")
RUBY = ("docu-ruby-driver",)
GO = ("docu-go-driver",)
CSHARP = ("docu-csharp-driver",)
PERL = ("DocuDB Perl Driver",)

# Connector driver names.
SPARK = ("docu-java-driver|docu-spark", "docu-java-driver|legacy|docu-spark")
KAFKA = (
    "docu-java-driver|sync|docu-kafka",
    "docu-java-driver|sync|docu-kafka|sink",
    "docu-java-driver|sync|docu-kafka|source",
)
KAFKA_SINK_SOURCE = KAFKA[1:]

# Known drivers whose platform text is never parsed (includes the connectors).
OTHER = SPARK + KAFKA + (
    "dgo",
    "docu-rust-driver-prototype",
    "docu-rust-driver",
    "docuc",
    "docuc / ext-docudb:HHVM",
    "docuc / ext-docudb:PHP",
    "docuc / docucxx",
    "docuc / DocuSwift",
    "DocuKitten",
    "nodejs|Docuose",
)

# Allow-lists: the monthly reports take every known name (33); the daily
# tables leave out the Kafka sink and source names (31).
MONTHLY_DRIVERS = JAVA + PYTHON + NODE + RUBY + GO + CSHARP + PERL + OTHER
DAILY_DRIVERS = tuple(n for n in MONTHLY_DRIVERS if n not in KAFKA_SINK_SOURCE)

# Application-name substrings that mark a vendor-internal tool (case-sensitive).
INTERNAL_APPS = (
    "stitch|",
    "docusqld",
    "docudrdl",
    "docuimport",
    "docuexport",
    "docudump",
    "docurestore",
    "documirror",
    "DocuDB Automation Agent",
    "DocuDB Atlas",
    "DocuDB Compass",
    "DocuDB PIT",
    "DocuDB CPS",
    "DocuDB Backup",
    "DocuDB Monitoring",
)

# Applications the monthly reports leave out: exact names, case-sensitive
# prefixes, and one prefix matched in any case.
EXCLUDED_APPS_EXACT = (
    "docudump",
    "docutop",
    "docurestore",
    "docudrdl",
    "docusqld",
    "docuimport",
    "docuexport",
    "documirror",
    "docufiles",
)
EXCLUDED_APPS_PREFIX = ("stitch|", "docush", "realm|")
EXCLUDED_APPS_PREFIX_ANY_CASE = "docudb"

# The BI connector, found by exact application name.
BIC_APPS = ("docusqld", "docudrdl")

# Developer tools, found by application-name substring (case-sensitive).
TOOLS = {"compass": "DocuDB Compass", "vscode": "vscode", "shell": "docush"}

# Driver families: the first substring the name contains decides its label;
# a name that contains none is its own family.
FAMILIES = (
    ("scala", "scala"),
    ("kafka", "kafka"),
    ("spark", "spark"),
    ("java", "java"),
    ("nodejs|Docuose", "nodejs | Docuose"),
    ("nodejs", "nodejs"),
)

# SKU billed as support; every other SKU, NULL included, is infrastructure.
SUPPORT_SKU = "NDS_ENTITLEMENTS"
