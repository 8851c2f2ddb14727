"""Value lists and constants of the benchmark's data generator.

These must equal the benchmark's own lists, in their natural order, for
generated rows to match: a pick takes the first entry whose running weight
reaches the draw. Lists longer than a few dozen entries are built from
their parts by rule (part types, containers).
"""

from __future__ import annotations

# Region names; keys count from 0.
REGIONS = ("AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST")

# Nation names with the step their region key takes from the previous
# nation's (the region key is the running sum of these steps).
NATIONS = (
    ("ALGERIA", 0), ("ARGENTINA", 1), ("BRAZIL", 0), ("CANADA", 0), ("EGYPT", 3),
    ("ETHIOPIA", -4), ("FRANCE", 3), ("GERMANY", 0), ("INDIA", -1), ("INDONESIA", 0),
    ("IRAN", 2), ("IRAQ", 0), ("JAPAN", -2), ("JORDAN", 2), ("KENYA", -4),
    ("MOROCCO", 0), ("MOZAMBIQUE", 0), ("PERU", 1), ("CHINA", 1), ("ROMANIA", 1),
    ("SAUDI ARABIA", 1), ("VIETNAM", -2), ("RUSSIA", 1), ("UNITED KINGDOM", 0), ("UNITED STATES", -2),
)

# Equal-weight lists.
PRIORITIES = ("1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW")
SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")
INSTRUCTIONS = ("DELIVER IN PERSON", "COLLECT COD", "TAKE BACK RETURN", "NONE")
SHIP_MODES = ("REG AIR", "AIR", "RAIL", "TRUCK", "MAIL", "FOB", "SHIP")
RETURN_FLAGS = ("R", "A")

# Part types: every combination of the three word lists, first list outermost.
TYPE_SIZES = ("STANDARD", "SMALL", "MEDIUM", "LARGE", "ECONOMY", "PROMO")
TYPE_FINISHES = ("ANODIZED", "BURNISHED", "PLATED", "POLISHED", "BRUSHED")
TYPE_METALS = ("TIN", "NICKEL", "BRASS", "STEEL", "COPPER")
PART_TYPES = tuple(f"{a} {b} {c}" for a in TYPE_SIZES for b in TYPE_FINISHES for c in TYPE_METALS)

# Containers: every size with every kind, size outermost.
CONTAINER_SIZES = ("SM", "LG", "MED", "JUMBO", "WRAP")
CONTAINER_KINDS = ("CASE", "BOX", "BAG", "JAR", "PACK", "PKG", "CAN", "DRUM")
CONTAINERS = tuple(f"{a} {b}" for a in CONTAINER_SIZES for b in CONTAINER_KINDS)

# The 92 colours part names are drawn from.
COLORS = (
    "almond antique aquamarine azure beige bisque black blanched blue blush brown burlywood "
    "burnished chartreuse chiffon chocolate coral cornflower cornsilk cream cyan dark deep dim "
    "dodger drab firebrick floral forest frosted gainsboro ghost goldenrod green grey honeydew "
    "hot indian ivory khaki lace lavender lawn lemon light lime linen magenta maroon medium "
    "metallic midnight mint misty moccasin navajo navy olive orange orchid pale papaya peach "
    "peru pink plum powder puff purple red rose rosy royal saddle salmon sandy seashell sienna "
    "sky slate smoke snow spring steel tan thistle tomato turquoise violet wheat white yellow"
).split()

# Weighted word lists of the comment grammar, as (word, weight).
NOUNS = (
    ("packages", 40), ("requests", 40), ("accounts", 40), ("deposits", 40), ("foxes", 20),
    ("ideas", 20), ("theodolites", 20), ("pinto beans", 20), ("instructions", 20),
    ("dependencies", 10), ("excuses", 10), ("platelets", 10), ("asymptotes", 10), ("courts", 5),
    ("dolphins", 5), ("multipliers", 1), ("sauternes", 1), ("warthogs", 1), ("frets", 1),
    ("dinos", 1), ("attainments", 1), ("somas", 1), ("Tiresias", 1), ("patterns", 1),
    ("forges", 1), ("braids", 1), ("frays", 1), ("warhorses", 1), ("dugouts", 1), ("notornis", 1),
    ("epitaphs", 1), ("pearls", 1), ("tithes", 1), ("waters", 1), ("orbits", 1), ("gifts", 1),
    ("sheaves", 1), ("depths", 1), ("sentiments", 1), ("decoys", 1), ("realms", 1), ("pains", 1),
    ("grouches", 1), ("escapades", 1), ("hockey players", 1),
)
VERBS = (
    ("sleep", 20), ("wake", 20), ("are", 20), ("cajole", 20), ("haggle", 20), ("nag", 10),
    ("use", 10), ("boost", 10), ("affix", 5), ("detect", 5), ("integrate", 5), ("maintain", 1),
    ("nod", 1), ("was", 1), ("lose", 1), ("sublate", 1), ("solve", 1), ("thrash", 1),
    ("promise", 1), ("engage", 1), ("hinder", 1), ("print", 1), ("x-ray", 1), ("breach", 1),
    ("eat", 1), ("grow", 1), ("impress", 1), ("mold", 1), ("poach", 1), ("serve", 1), ("run", 1),
    ("dazzle", 1), ("snooze", 1), ("doze", 1), ("unwind", 1), ("kindle", 1), ("play", 1),
    ("hang", 1), ("believe", 1), ("doubt", 1),
)
ADVERBS = (
    ("sometimes", 1), ("always", 1), ("never", 1), ("furiously", 50), ("slyly", 50),
    ("carefully", 50), ("blithely", 40), ("quickly", 30), ("fluffily", 20), ("slowly", 1),
    ("quietly", 1), ("ruthlessly", 1), ("thinly", 1), ("closely", 1), ("doggedly", 1),
    ("daringly", 1), ("bravely", 1), ("stealthily", 1), ("permanently", 1), ("enticingly", 1),
    ("idly", 1), ("busily", 1), ("regularly", 1), ("finally", 1), ("ironically", 1),
    ("evenly", 1), ("boldly", 1), ("silently", 1),
)
PREPOSITIONS = (
    ("about", 50), ("above", 50), ("according to", 50), ("across", 50), ("after", 50),
    ("against", 40), ("along", 40), ("alongside of", 30), ("among", 30), ("around", 20),
    ("at", 10), ("atop", 1), ("before", 1), ("behind", 1), ("beneath", 1), ("beside", 1),
    ("besides", 1), ("between", 1), ("beyond", 1), ("by", 1), ("despite", 1), ("during", 1),
    ("except", 1), ("for", 1), ("from", 1), ("in place of", 1), ("inside", 1), ("instead of", 1),
    ("into", 1), ("near", 1), ("of", 1), ("on", 1), ("outside", 1), ("over", 1), ("past", 1),
    ("since", 1), ("through", 1), ("throughout", 1), ("to", 1), ("toward", 1), ("under", 1),
    ("until", 1), ("up", 1), ("upon", 1), ("whithout", 1), ("with", 1), ("within", 1),
)
AUXILIARIES = (
    ("do", 1), ("may", 1), ("might", 1), ("shall", 1), ("will", 1), ("would", 1), ("can", 1),
    ("could", 1), ("should", 1), ("ought to", 1), ("must", 1), ("will have to", 1),
    ("shall have to", 1), ("could have to", 1), ("should have to", 1), ("must have to", 1),
    ("need to", 1), ("try to", 1),
)
TERMINATORS = ((".", 50), (";", 1), (":", 1), ("?", 1), ("!", 1), ("--", 1))
ADJECTIVES = (
    ("special", 20), ("pending", 20), ("unusual", 20), ("express", 20), ("furious", 1),
    ("sly", 1), ("careful", 1), ("blithe", 1), ("quick", 1), ("fluffy", 1), ("slow", 1),
    ("quiet", 1), ("ruthless", 1), ("thin", 1), ("close", 1), ("dogged", 1), ("daring", 1),
    ("brave", 1), ("stealthy", 1), ("permanent", 1), ("enticing", 1), ("idle", 1), ("busy", 1),
    ("regular", 50), ("final", 40), ("ironic", 40), ("even", 30), ("bold", 20), ("silent", 10),
)

# Sentence, noun-phrase and verb-phrase forms with their weights:
# N noun phrase, V verb phrase, P prepositional phrase, T terminator;
# n noun, j adjective, d adverb, v verb, x auxiliary.
SENTENCES = (("N V T", 3), ("N V P T", 3), ("N V N T", 3), ("N P V N T", 1), ("N P V P T", 1))
NOUN_PHRASES = (("n", 10), ("j n", 20), ("j, j n", 10), ("d j n", 50))
VERB_PHRASES = (("v", 30), ("x v", 1), ("v d", 40), ("x v d", 1))

# Calendar bounds, as day offsets from 1992-01-01: orders are placed up
# to 1998-08-02, and lines ship, commit and arrive relative to their order.
START_YEAR = 1992
ORDER_DATE_SPAN = 2405
CURRENT_DAY = 1263  # 1995-06-17, the cut for flags and statuses

# Rows per unit of scale.
BASE_ROWS = {"part": 200_000, "supplier": 10_000, "customer": 150_000, "orders": 1_500_000}
SUPPLIERS_PER_PART = 4
MAX_LINES = 7
CLERKS_PER_SCALE = 1000

# Mean comment lengths; a comment is 0.4 to 1.6 times as long.
COMMENT_MEAN = {
    "part": 14, "lineitem": 27, "orders": 49, "supplier": 63, "nation": 72, "region": 72,
    "customer": 73, "partsupp": 124,
}
ADDRESS_MEAN = 25

# The planted supplier remark.
REMARK_BASE = "Customer "
REMARK_COMPLAINT = "Complaints"
REMARK_PRAISE = "Recommends"
REMARK_PER_10000 = 10
