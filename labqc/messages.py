"""Comment and flag message texts written into deliverables.

These texts are output values that downstream systems match on, so they are kept
verbatim here, in one place. Every QC message ends with a semicolon and one space;
the two censoring comments end at the semicolon.
"""

# Censoring comments; {value} is the lab's value as shortest round-trip decimal text.
BELOW_MDL = "Lab reported a value of {value} which was below the MDL;"
BELOW_LQL = "Lab reported a value of {value} which was below the LQL;"

# Field-replicate check, in rule order.
RPD_OTHER = (
    "SUS: Result value is defined as suspect by data owner because replicate samples exceed the 15% "
    "relative percent difference permitted for analytes that are neither nutrients nor metals; "
)
RPD_METAL = (
    "SUS: Result value is defined as suspect by data owner because replicate samples exceed the 30% "
    "relative percent difference permitted for metals; "
)
RPD_NUTRIENT = (
    "SUS: Result value is defined as suspect by data owner because replicate samples exceed the 30% "
    "relative percent difference permitted for nutrients; "
)
ONE_QUANTIFIED = (
    "SUS: Result value is defined as suspect by data owner because either the replicate or the sample "
    "is not quantified, but the other is greater than twice the lower quantitation limit; "
)
ONE_DETECTED = (
    "SUS: Result value is defined as suspect by data owner because either the replicate or the sample "
    "concentration is not detected, but the other is detected above method detection limit though not "
    "quantified; "
)
REPLICATE_MESSAGES = (RPD_OTHER, RPD_METAL, RPD_NUTRIENT, ONE_QUANTIFIED, ONE_DETECTED)

# Field-blank check, in rule order.
BLANK_TRACE = (
    "FBK: Analyte detected in field blank but not quantified as it is less than the Lower "
    "Quantification Limit; "
)
BLANK_ONLY = (
    "FBK: Analyte detected and quantified in field blank but not quantified in environmental sample; "
)
BLANK_UNDER_5X = (
    "FBK: Analyte detected and quantified in field blank. Environmental sample analyte concentration "
    "less than five times the field blank's concentration; "
)
BLANK_OVER_5X = (
    "FBK: Analyte detected and quantified in field blank. Environmental sample analyte concentration "
    "at least 5 times the field blank's concentration; "
)
BLANK_MESSAGES = (BLANK_TRACE, BLANK_ONLY, BLANK_UNDER_5X, BLANK_OVER_5X)

# Fraction check; {part} and {whole} are "<analyte>, <fraction>" of each side.
PART_EXCEEDS = (
    "SUS: Result value is defined as suspect by data owner due to comparison of filtered fractions. "
    "Dissolved fraction ({part}) was found to be greater than the total fraction ({whole}) plus the "
    "lower quantitation limit; "
)
WHOLE_UNQUANTIFIED = (
    "SUS: Result value is defined as suspect by data owner due to comparison of filtered fractions. "
    "Dissolved fraction ({part}) was detected and quantified but total fraction ({whole}) was not "
    "quantified; "
)
WHOLE_UNDETECTED = (
    "SUS: Result value is defined as suspect by data owner due to comparison of filtered fractions. "
    "Dissolved fraction ({part}) was present below lower quantitation limit, but total fraction "
    "({whole}) was not detected; "
)
FRACTION_MESSAGES = (PART_EXCEEDS, WHOLE_UNQUANTIFIED, WHOLE_UNDETECTED)

# A lab-reported method-blank hit (lab flag translated to FBK) gets this fixed text.
LAB_BLANK = "FBK: According to lab, analyte detected in lab method blank; "

# Any other translated lab code: "<code>: <remark from the qualifier table>; ".
LAB_CODE = "{code}: {remark}; "
