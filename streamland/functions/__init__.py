"""Column functions: JVM-side expressions used inside the table operators."""

from streamland.functions.json import (
    field_variant,
    int_field,
    int_value,
    is_json_null,
    json_object,
    json_value_text,
    object_fields,
    string_field,
    string_value,
    trim_ws,
)
from streamland.functions.lists import (
    merge_lists_all,
    merge_lists_distinct,
    split_keep_inner,
    list_members,
    join_set,
)
from streamland.functions.numbers import parse_java_double, parse_java_int
from streamland.functions.times import (
    epoch_millis,
    statdate_day,
    utc_date,
    utc_day_of_millis,
    utc_hour,
)
