"""Reference SQL (DuckDB dialect) stating what each job returns.

These statements run over views named after the tables of a data folder and
are the test oracle of the Spark jobs: they say the same thing in plain SQL,
without any of the jobs' scaling techniques (no chunked scans, no prefix
joins, no pre-aggregation).

``FOLD`` is the folded comparison form of a text column.
"""

from __future__ import annotations


def fold(expr: str) -> str:
    return f"rtrim(lower(strip_accents({expr})), ' ')"


AS_OF = 1769990400
RECENT = AS_OF - 200 * 86400
ALIVE = AS_OF - 2 * 86400

_OCTET = "(0|[1-9][0-9]{0,2})"
_IP_RE = r"\.".join([_OCTET] * 4)

# Validation: one row per record (identical rows once) with its reject reason.
VALIDATED = f"""
recs as (select distinct * from auth_events),
rules as (select distinct sensor, "user" from blacklist_rules),
validated as (
  select r.*, case
    when r.msg_type is null then 'malformed'
    when r.msg_type not in (2, 3) then 'unknown_type'
    when r.ip is null or r."user" is null or r.client is null or r.time is null
      or (r.msg_type = 2 and r.password is null)
      or (r.msg_type = 3 and (r.key_type is null or r.key_data is null or r.key_bits is null)) then 'missing_field'
    when not regexp_full_match(r.ip, '{_IP_RE}') then 'bad_ip'
    when greatest(cast(split_part(r.ip, '.', 1) as bigint), cast(split_part(r.ip, '.', 2) as bigint),
                  cast(split_part(r.ip, '.', 3) as bigint), cast(split_part(r.ip, '.', 4) as bigint)) > 255 then 'bad_ip'
    when exists (select 1 from rules b where b."user" = r."user"
                 and (b.sensor = '*' or b.sensor = coalesce(r.peer, 'unknown'))) then 'blacklisted'
  end as reject_reason
  from recs r)"""

_ATTACKER_ID = (
    "cast(split_part(ip, '.', 1) as bigint) * 16777216 + cast(split_part(ip, '.', 2) as bigint) * 65536"
    " + cast(split_part(ip, '.', 3) as bigint) * 256 + cast(split_part(ip, '.', 4) as bigint)"
)

ACCEPTED = f"""{VALIDATED},
accepted as (
  select *, {_ATTACKER_ID} as attacker_id,
    {fold("coalesce(sensor, peer, 'unknown')")} as target,
    to_timestamp(time) as date
  from validated where reject_reason is null)"""

SESSIONIZED = f"""{ACCEPTED},
ordered as (
  select *, lag(time) over (partition by attacker_id, target order by time, event_id) as prev from accepted),
sessionized as (
  select *, last_value(case when prev is null or time - prev > 3600 then event_id end ignore nulls)
    over (partition by attacker_id, target order by time, event_id
          rows between unbounded preceding and current row) as session_id
  from ordered)"""

KEYS = f"""{ACCEPTED},
keys as (
  select event_id, attacker_id, target, date, key_type, key_bits, key_data,
    coalesce(fingerprint, md5(try(from_base64(key_data)))) as fingerprint
  from accepted where msg_type = 3)"""


def _geolocate(ids: str, id_col: str) -> str:
    return f"""
  select a.{id_col} as attacker_id, coalesce(
    (select b.loc_id from geo_blocks b where a.{id_col} between b.start_ip and b.end_ip
     order by b.end_ip - b.start_ip, b.start_ip, b.loc_id limit 1), 1) as loc_id
  from {ids} a"""


VALIDATE_EVENTS = f"with {VALIDATED} select * from validated"

NORMALIZE_EVENTS = f"""
with recs as (select distinct * from auth_events)
select event_id, {_ATTACKER_ID} as attacker_id, coalesce(peer, 'unknown') as peer,
  {fold("coalesce(sensor, peer, 'unknown')")} as target, to_timestamp(time) as date, "user", password, client
from recs
where regexp_full_match(ip, '{_IP_RE}')
  and greatest(cast(split_part(ip, '.', 1) as bigint), cast(split_part(ip, '.', 2) as bigint),
               cast(split_part(ip, '.', 3) as bigint), cast(split_part(ip, '.', 4) as bigint)) <= 255"""

FILTER_BLACKLIST = """
with recs as (select distinct * from auth_events)
select * from recs r
where not exists (select 1 from blacklist_rules b where b."user" = r."user"
                  and (b.sensor = '*' or b.sensor = coalesce(r.peer, 'unknown')))"""

MERGE_BLACKLISTS = 'select distinct sensor, "user" from blacklist_rules'

INGEST_COUNTS = f"""
with {VALIDATED}
select {fold("coalesce(sensor, peer, 'unknown')")} as target, reject_reason, count(*) as n
from validated group by all"""

ROUTE_MESSAGES = """
select event_id, conn_id, msg_type, case when msg_type = 2 then 'password' when msg_type = 3 then 'key'
  when msg_type in (0, 1, 10, 11, 16) then 'control' else 'unknown' end as route
from sensor_messages"""

RESOLVE_SENSOR = """
select event_id, conn_id, coalesce(
  last_value(case when msg_type = 1 then name end ignore nulls)
    over (partition by conn_id order by event_id rows between unbounded preceding and current row),
  peer, 'unknown') as sensor
from sensor_messages
qualify msg_type in (2, 3)"""

EXTRACT_KEYS = f"with {KEYS} select event_id, key_type, key_bits, key_data, fingerprint from keys"

BUILD_PUBKEYS = f"""
with {KEYS}
select min(event_id) as id, arg_min(key_type, event_id) as name, fingerprint,
  arg_min(key_data, event_id) as data, arg_min(key_bits, event_id) as bits
from keys where fingerprint is not null group by fingerprint"""

LINK_ATTEMPT_KEYS = f"""
with {KEYS},
fresh as (select fingerprint, min(event_id) as id from keys where fingerprint is not null group by fingerprint)
select k.event_id as attempt_id, coalesce(s.id, f.id) as pubkey_id
from keys k join fresh f using (fingerprint) left join stored_pubkeys s using (fingerprint)"""

GEOLOCATE_ATTACKERS = f"""
with {ACCEPTED}, ids as (select distinct attacker_id from accepted)
{_geolocate("ids", "attacker_id")}"""

ATTACH_DNS = f"""
with {ACCEPTED}, ips as (select distinct ip from accepted)
select i.ip, coalesce((select min(p.dns) from ptr_records p where p.ip = i.ip), '') as dns from ips i"""

BUILD_ATTACKERS = f"""
with {ACCEPTED},
act as (select attacker_id, any_value(ip) as ip, min(date) as first_seen, max(date) as last_seen, count(*) as n
        from accepted group by attacker_id),
loc as ({_geolocate("act", "attacker_id")})
select a.attacker_id as id, a.ip, a.first_seen, a.last_seen,
  coalesce((select min(p.dns) from ptr_records p where p.ip = a.ip), '') as dns, '' as notes,
  l.loc_id, a.n as n_attempts
from act a join loc l using (attacker_id)"""

SESSIONIZE_EVENTS = f"with {SESSIONIZED} select event_id, attacker_id, target, date, session_id from sessionized"

SESSIONIZE_ARRIVAL = f"""
with {ACCEPTED},
ordered as (select *, lag(time) over (partition by attacker_id, target order by event_id) as prev from accepted)
select event_id, attacker_id, target, date,
  last_value(case when prev is null or time - prev > 3600 then event_id end ignore nulls)
    over (partition by attacker_id, target order by event_id rows between unbounded preceding and current row) as session_id
from ordered"""

BUILD_SESSIONS = f"""
with {SESSIONIZED}
select session_id as id, attacker_id, min(date) as first_attempt, max(date) as last_attempt, target, count(*) as n_attempts
from sessionized group by session_id, attacker_id, target"""

BUILD_ATTEMPTS = f"""
with {SESSIONIZED}
select event_id as id, attacker_id, session_id, "user", case when msg_type = 2 then password end as password,
  target, date, client, coalesce(success, false) as success
from sessionized"""

LATEST_SESSION = """
select attacker_id, target, id, last_attempt from stored_sessions
qualify row_number() over (partition by attacker_id, target order by last_attempt desc nulls last, id desc) = 1"""

TARGET_STATUS = f"""
select target,
  coalesce(cast(max(last_attempt) > to_timestamp({RECENT}) as int), 0) as recent,
  coalesce(cast(max(last_attempt) > to_timestamp({ALIVE}) as int), 0) as alive
from stored_sessions group by target"""

RECENT_ATTEMPTS = f"select * from stored_attempts where date > to_timestamp({RECENT})"

TOP_LOGINS = f"""
select {fold('"user"')} as "user", count(*) as n from stored_attempts group by 1
order by n desc, 1 asc nulls first limit 20"""

TOP_PASSWORDS = f"""
select {fold("password")} as password, count(*) as n from stored_attempts group by 1
order by n desc, 1 asc nulls first limit 20"""

TOP_CREDENTIALS = f"""
select {fold('"user"')} as "user", {fold("password")} as password, count(*) as n from stored_attempts group by 1, 2
order by n desc, 1 asc nulls first, 2 asc nulls first limit 20"""

_PLACED = """stored_attackers a join geo_locations l on a.loc_id = l.loc_id"""

TOP_COUNTRIES = f"""
select c.country, cast(sum(a.n_attempts) as bigint) as n
from {_PLACED} join country_names c on c.code = l.country
group by l.country, c.country order by n desc nulls last, l.country limit 10"""

_ALIVE_TARGETS = f"(select target from stored_sessions group by target having max(last_attempt) > to_timestamp({ALIVE}))"
_RECENT_TARGETS = f"(select target from stored_sessions group by target having max(last_attempt) > to_timestamp({RECENT}))"

_SESSION_PLACED = """stored_sessions s join stored_attackers a on s.attacker_id = a.id
  join geo_locations l on a.loc_id = l.loc_id"""

TOP_COUNTRIES_BY_TARGET = f"""
select target, country, n from (
  select s.target, c.country, l.country as code, cast(sum(s.n_attempts) as bigint) as n
  from {_SESSION_PLACED} join country_names c on c.code = l.country
  where s.target in {_RECENT_TARGETS}
  group by s.target, l.country, c.country)
qualify row_number() over (partition by target order by n desc nulls last, code) <= 10"""

BREAKIN_COUNTRIES = f"""
with winners as (select distinct attacker_id from stored_attempts
                 where success and client is not null and lower(client) not like '%libssh%')
select c.country, count(*) as n
from winners w join {_PLACED} on a.id = w.attacker_id join country_names c on c.code = l.country
group by l.country, c.country order by n desc, l.country limit 10"""


def _histogram(bucket_expr: str, size: int, by_target: bool) -> str:
    recent = f"select * from stored_attempts where date > to_timestamp({RECENT})"
    if by_target:
        recent += f" and target in {_ALIVE_TARGETS}"
        keys, key_sel = "target, ", "t.target, "
        frame = "(select distinct target from r) t cross join"
        part = "partition by target"
        join_on = "c.target = t.target and c.b = g.b"
    else:
        keys, key_sel = "", ""
        frame = "(select 1 from r limit 1) t cross join"
        part = ""
        join_on = "c.b = g.b"
    return f"""
with r as ({recent}),
c as (select {keys}{bucket_expr} as b, count(*) as n from r group by all),
filled as (select {key_sel}g.b, coalesce(c.n, 0) as n
           from {frame} (select unnest(range({size})) as b) g left join c on {join_on})
select {keys}b, n, cast(round_even(100.0 * n / max(n) over ({part}), 0) as int) as pct from filled"""


_WEEKDAY = "(isodow(date) - 1)"
_HOUR = "hour(date)"

WEEKDAY_HISTOGRAM = (
    "select b as weekday, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][b + 1] as label, n, pct from ("
    + _histogram(_WEEKDAY, 7, False)
    + ")"
)
WEEKDAY_HISTOGRAM_BY_TARGET = (
    "select target, b as weekday, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][b + 1] as label, n, pct from ("
    + _histogram(_WEEKDAY, 7, True)
    + ")"
)
ATTACKER_ACTIVITY_BY_HOUR_TARGET = """
select t.target, cast(h.hour as integer) as hour, count(a.id) as attempts, count(distinct a.attacker_id) as attackers
from (select distinct target from stored_attempts where date is not null) t
cross join (select unnest(range(24)) as hour) h
left join stored_attempts a on a.target = t.target and date_part('hour', a.date) = h.hour
group by all"""

HOUR_HISTOGRAM = "select b as hour, n, pct from (" + _histogram(_HOUR, 24, False) + ")"
HOUR_HISTOGRAM_BY_TARGET = "select target, b as hour, n, pct from (" + _histogram(_HOUR, 24, True) + ")"

COUNTRY_INTENSITY = f"""
select n, code, cast(round_even(100.0 * n / max(n) over (), 0) as int) as pct from (
  select l.country as code, cast(sum(a.n_attempts) as bigint) as n from {_PLACED} group by l.country)
order by n desc, code"""

COUNTRY_INTENSITY_BY_TARGET = f"""
select target, n, code, cast(round_even(100.0 * n / max(n) over (partition by target), 0) as int) as pct from (
  select s.target, l.country as code, cast(sum(s.n_attempts) as bigint) as n
  from {_SESSION_PLACED} where s.target in {_ALIVE_TARGETS} group by s.target, l.country)"""

MAP_REGIONS = f"""
select l.country as code, cast(sum(a.n_attempts) as bigint) as n, c.country
from {_PLACED} join country_names c on c.code = l.country group by l.country, c.country"""

MAP_REGIONS_BY_TARGET = f"""
select s.target, l.country as code, cast(sum(s.n_attempts) as bigint) as n, c.country
from {_SESSION_PLACED} join country_names c on c.code = l.country
where s.target in {_ALIVE_TARGETS} group by s.target, l.country, c.country"""

MAP_MARKERS = f"""
select l.loc_id, l.latitude, l.longitude, cast(sum(a.n_attempts) as bigint) as n, l.city
from {_PLACED} group by l.loc_id, l.latitude, l.longitude, l.city
order by n desc nulls last, l.loc_id limit 250"""

MAP_MARKERS_BY_TARGET = f"""
select * from (
  select s.target, l.loc_id, l.latitude, l.longitude, cast(sum(s.n_attempts) as bigint) as n, l.city
  from {_SESSION_PLACED} where s.target in {_ALIVE_TARGETS}
  group by s.target, l.loc_id, l.latitude, l.longitude, l.city)
qualify row_number() over (partition by target order by n desc nulls last, loc_id) <= 250"""


def _audit_counts(parents: str, fk: str) -> str:
    return f"""
select p.id, p.n_attempts as stored, c.computed
from {parents} p join (select {fk} as id, count(*) as computed from stored_attempts group by {fk}) c using (id)
where p.n_attempts <> c.computed"""


def _audit_dates(parents: str, fk: str, first: str, last: str) -> str:
    return f"""
select p.id, p.{first} as stored_first, p.{last} as stored_last, c.computed_first, c.computed_last
from {parents} p join (select {fk} as id, min(date) as computed_first, max(date) as computed_last
                       from stored_attempts group by {fk}) c using (id)
where p.{first} is distinct from c.computed_first or p.{last} is distinct from c.computed_last"""


AUDIT_ATTACKER_COUNTS = _audit_counts("stored_attackers", "attacker_id")
AUDIT_SESSION_COUNTS = _audit_counts("stored_sessions", "session_id")
AUDIT_ATTACKER_DATES = _audit_dates("stored_attackers", "attacker_id", "first_seen", "last_seen")
AUDIT_SESSION_DATES = _audit_dates("stored_sessions", "session_id", "first_attempt", "last_attempt")

_FRESH_LOCATION = _geolocate("stored_attackers", "id")

AUDIT_GEOLOCATION = f"""
with fresh as ({_FRESH_LOCATION})
select a.id, a.ip, a.loc_id as old, f.loc_id as new
from stored_attackers a join fresh f on f.attacker_id = a.id where a.loc_id is distinct from f.loc_id"""

REPAIR_ATTACKER_COUNTS = f"""
with fix as ({AUDIT_ATTACKER_COUNTS})
select a.id, a.ip, a.first_seen, a.last_seen, a.dns, a.notes, a.loc_id,
  case when fix.id is not null then fix.computed else a.n_attempts end as n_attempts
from stored_attackers a left join fix using (id)"""

REPAIR_SESSION_COUNTS = f"""
with fix as ({AUDIT_SESSION_COUNTS})
select s.id, s.attacker_id, s.first_attempt, s.last_attempt, s.target,
  case when fix.id is not null then fix.computed else s.n_attempts end as n_attempts
from stored_sessions s left join fix using (id)"""

REPAIR_ATTACKER_DATES = f"""
with fix as ({AUDIT_ATTACKER_DATES})
select a.id, a.ip,
  case when fix.id is not null then fix.computed_first else a.first_seen end as first_seen,
  case when fix.id is not null then fix.computed_last else a.last_seen end as last_seen,
  a.dns, a.notes, a.loc_id, a.n_attempts
from stored_attackers a left join fix using (id)"""

REPAIR_SESSION_DATES = f"""
with fix as ({AUDIT_SESSION_DATES})
select s.id, s.attacker_id,
  case when fix.id is not null then fix.computed_first else s.first_attempt end as first_attempt,
  case when fix.id is not null then fix.computed_last else s.last_attempt end as last_attempt,
  s.target, s.n_attempts
from stored_sessions s left join fix using (id)"""

REPAIR_GEOLOCATION = f"""
with fresh as ({_FRESH_LOCATION})
select a.id, a.ip, a.first_seen, a.last_seen, a.dns, a.notes, f.loc_id, a.n_attempts
from stored_attackers a join fresh f on f.attacker_id = a.id"""

ATTACKER_PROFILES = f"""
with s as (select attacker_id as id, count(*) as sessions, count(distinct target) as targets
           from stored_sessions group by attacker_id),
t as (select attacker_id as id, count(*) as attempts, count(distinct {fold('"user"')}) as users,
        count(distinct {fold("password")}) as passwords, count(*) filter (where password is null) as key_attempts
      from stored_attempts group by attacker_id)
select a.id, a.ip, l.country as code, coalesce(s.sessions, 0) as sessions, coalesce(s.targets, 0) as targets,
  coalesce(t.attempts, 0) as attempts, coalesce(t.users, 0) as users, coalesce(t.passwords, 0) as passwords,
  coalesce(t.key_attempts, 0) as key_attempts
from stored_attackers a left join geo_locations l on l.loc_id = a.loc_id
  left join s on s.id = a.id left join t on t.id = a.id"""

SENSOR_DAILY_ACTIVITY = """
select target, cast(date as date) as day, count(*) as attempts, count(distinct attacker_id) as attackers,
  count(distinct session_id) as sessions
from stored_attempts where date is not null group by all"""

CREDENTIAL_SPREAD = f"""
select {fold('"user"')} as "user", {fold("password")} as password, count(*) as attempts,
  count(distinct attacker_id) as attackers, count(distinct target) as targets
from stored_attempts where password is not null group by 1, 2 having count(distinct attacker_id) >= 3"""

SHARED_KEY_ATTACKERS = f"""
with {KEYS}
select fingerprint, arg_min(key_type, event_id) as key_type, count(*) as attempts,
  count(distinct attacker_id) as attackers, count(distinct target) as targets,
  min(date) as first_seen, max(date) as last_seen
from keys where fingerprint is not null group by fingerprint"""

NEW_ATTACKERS_DAILY = f"""
with {ACCEPTED},
firsts as (select attacker_id, min(cast(date as date)) as first_day from accepted group by attacker_id)
select cast(a.date as date) as day, count(distinct a.attacker_id) as active,
  count(distinct case when f.first_day = cast(a.date as date)
                       and a.attacker_id not in (select id from stored_attackers) then a.attacker_id end) as new,
  count(*) as attempts
from accepted a join firsts f using (attacker_id) group by 1"""

SESSION_LENGTH_PROFILE = f"""
with s as ({BUILD_SESSIONS})
select target, count(*) as sessions, avg(n_attempts) as mean_attempts, max(n_attempts) as max_attempts,
  avg(epoch(last_attempt) - epoch(first_attempt)) as mean_seconds,
  cast(max(epoch(last_attempt) - epoch(first_attempt)) as bigint) as max_seconds
from s group by target"""

INGEST_BATCH = BUILD_ATTEMPTS
STREAM_INGEST = BUILD_ATTEMPTS

STREAM_ATTACKERS = f"""
with {ACCEPTED}
select attacker_id, min(date) as first_seen, max(date) as last_seen, count(*) as n_attempts
from accepted group by attacker_id"""

STREAM_SENSOR_LIVENESS = f"""
with {ACCEPTED}
select target, max(date) as last_attempt, count(*) as n_attempts from accepted group by target"""

STREAM_SESSION_LABELS = f"select event_id, attacker_id, target, session_id from ({SESSIONIZE_ARRIVAL})"

STREAM_ENRICH = f"""
with {ACCEPTED}, ids as (select distinct attacker_id from accepted),
loc as ({_geolocate("ids", "attacker_id")})
select a.event_id, a.attacker_id, l.loc_id from accepted a join loc l using (attacker_id)"""

STREAM_SESSIONS = f"select attacker_id, target, first_attempt, last_attempt, n_attempts from ({BUILD_SESSIONS})"


LOAD_COUNTRIES = """
select code, country from country_names
union all select 'O1', 'Other Country' where not exists (select 1 from country_names where code = 'O1')"""

# A prefix belongs to the list if all its addresses attack and its parent has one that doesn't.
FIREWALL_BLOCKLIST = f"""
with {ACCEPTED},
attempts as (select attacker_id, date from stored_attempts union all select attacker_id, date from accepted),
addresses as (
  select attacker_id as id, count(*) as n, max(date) as last_seen from attempts where attacker_id between 0 and 4294967295 group by 1),
full_prefixes as (
  select free, (id >> free) << free as first_ip, sum(n) as n, max(last_seen) as last_seen
  from addresses, range(0, 33) r(free) group by 1, 2 having count(*) = (1::bigint << free))
select concat(first_ip >> 24, '.', (first_ip >> 16) & 255, '.', (first_ip >> 8) & 255, '.', first_ip & 255, '/', 32 - free) as network,
  first_ip, first_ip + (1::bigint << free) - 1 as last_ip, n::bigint as attempts, last_seen
from full_prefixes p
where not exists (select 1 from full_prefixes q where q.free = p.free + 1 and q.first_ip = (p.first_ip >> q.free) << q.free)"""

BREAKIN_INCIDENTS = f"""
with {ACCEPTED},
attempts as (
  select *, case when msg_type = 2 then password end as pass, coalesce(success, false) and not lower(client) like '%libssh%' as broke_in,
    row_number() over (partition by attacker_id, target order by date, event_id) as place
  from accepted),
pairs as (
  select attacker_id, target, count(*) as n, min(date) as first_date, count(*) filter (broke_in) as breakins,
    min(place) filter (broke_in) as place
  from attempts group by all)
select a.attacker_id, a.target, a.date, a."user", a.pass as password, a.client, place as tries,
  (epoch(a.date) - epoch(first_date))::bigint as seconds, breakins, n - place as later
from pairs join attempts a using (attacker_id, target, place)"""

SHARED_ATTACK_SCRIPTS = f"""
with {SESSIONIZED},
scripts as (
  select session_id, attacker_id, target, list("user" order by time, event_id) as users, list(password order by time, event_id) as passwords,
    min(date) as first_seen, max(date) as last_seen
  from sessionized where msg_type = 2 group by all having count(*) > 1)
select users, passwords, count(*) as sessions, count(distinct attacker_id) as attackers, count(distinct target) as targets,
  min(first_seen) as first_seen, max(last_seen) as last_seen
from scripts group by users, passwords having count(distinct attacker_id) > 1"""

EMERGING_CREDENTIALS = f"""
with {ACCEPTED}
select "user", password, count(*) as attempts, count(distinct attacker_id) as attackers, count(distinct target) as targets,
  min(date) as first_seen, max(date) as last_seen
from accepted a where msg_type = 2
  and not exists (select 1 from stored_attempts s where s."user" = a."user" and s.password = a.password)
group by "user", password"""

LOCAL_WEEK_HEATMAP = f"""
with counted as (
  select isodow(local) - 1 as weekday, hour(local) as hour, count(*) as n
  from (select timezone('America/New_York', date) as local from stored_attempts where date > to_timestamp({RECENT})) group by all),
cells as (select w.range::int as weekday, h.range::int as hour from range(7) w, range(24) h where exists (select 1 from counted))
select weekday, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][weekday + 1] as label, hour, coalesce(n, 0) as n,
  round_even(coalesce(n, 0) * 100.0 / max(n) over (), 0)::int as pct
from cells left join counted using (weekday, hour)"""


def _missing(check: str, table: str, column: str, parents: str, key: str) -> str:
    return f"""
select '{check}' as "check", {column}::varchar as value, count(*) as n from {table}
where {column} is not null and {column} not in (select {key} from {parents}) group by {column}"""


def _empty(kind: str, first: str, last: str) -> str:
    return f"""
select 'empty_{kind}', id::varchar, 1 from stored_{kind}s p
where not exists (select 1 from stored_attempts a where a.{kind}_id = p.id)
  and ({first} is not null or {last} is not null or n_attempts is distinct from 0)"""


AUDIT_REFERENCES = " union all ".join([
    _missing("attempt_attacker", "stored_attempts", "attacker_id", "stored_attackers", "id"),
    _missing("attempt_session", "stored_attempts", "session_id", "stored_sessions", "id"),
    _missing("session_attacker", "stored_sessions", "attacker_id", "stored_attackers", "id"),
    _missing("attacker_location", "stored_attackers", "loc_id", "geo_locations", "loc_id"),
    _missing("block_location", "geo_blocks", "loc_id", "geo_locations", "loc_id"),
    _missing("location_country", "geo_locations", "country", "country_names", "code"),
    """
select 'session_mismatch', s.id::varchar, count(*) from stored_sessions s join stored_attempts a on a.session_id = s.id
where a.attacker_id <> s.attacker_id or a.target <> s.target group by s.id""",
    _empty("attacker", "first_seen", "last_seen"), _empty("session", "first_attempt", "last_attempt"),
])

REBUILD_FROM_ATTEMPTS = """
with ordered as (
  select *, lag(date) over (partition by attacker_id, target order by date, id) as prev from stored_attempts where date is not null),
labelled as (
  select *, last_value(case when prev is null or date - prev > interval 3600 seconds then id end ignore nulls)
    over (partition by attacker_id, target order by date, id rows between unbounded preceding and current row) as label
  from ordered)
select label as id, attacker_id, min(date) as first_attempt, max(date) as last_attempt, target, count(*) as n_attempts
from labelled group by all
union all select id, attacker_id, null, null, target, 1 from stored_attempts where date is null"""

STREAM_SESSIONS_OPEN = f"""
select attacker_id, target, first_attempt, last_attempt, n_attempts
from (select *, row_number() over (partition by attacker_id, target order by last_attempt desc) as place from ({BUILD_SESSIONS}))
where place = 1 and last_attempt >= (select max(last_attempt) from ({BUILD_SESSIONS})) - interval 7 days - interval 3600 seconds"""

STREAM_LIVE_ORIGINS = f"""
with {ACCEPTED}, ids as (select distinct attacker_id from accepted), located as ({_geolocate("ids", "attacker_id")})
select target, country as code, count(*) as n_attempts, count(distinct attacker_id) as attackers, max(date) as last_attempt
from accepted join located using (attacker_id) left join geo_locations using (loc_id) group by target, country"""
