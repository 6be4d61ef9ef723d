"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

ARCHIVED_PAGES = """
with payloads as (
    select page_id, url, strlen(coalesce(html, '')) as payload_bytes, sha1(coalesce(html, '')) as payload_digest,
        max(page_id) over (partition by coalesce(html, '')) as response_id
    from pages
), judged as (
    select *, case when payload_bytes >= 1000 and page_id < response_id then response_id end as refers_to
    from payloads
)
select page_id, payload_bytes, payload_digest, if(refers_to is null, 'response', 'revisit') as record_type,
    refers_to, url
from judged
"""

SOURCE_AUDIT = r"""
with docs as (
    select row_number() over () as document, coalesce(lang, '') as lang, coalesce(source, '') as source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
), uses as (
    select document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from docs
), kept as (
    select lang, term, count(*) as total from uses group by all having count(distinct document) >= 10
), sources as (
    select distinct lang, source from docs
), counted as (
    select lang, source, term, total, coalesce(own, 0) as own
    from sources join kept using (lang)
    left join (select lang, source, term, count(*) as own from uses group by all) using (lang, source, term)
), rated as (
    select *, 1 + 1000000000 * (own::hugeint + 2) // sum(own + 2) over own_group as p,
        1 + 1000000000 * (total::hugeint + 2) // sum(total + 2) over own_group as q
    from counted window own_group as (partition by lang, source)
), sums as (
    select lang, one.source, other.source as item,
        sum((one.p - other.p) * (one.p - other.p) // (one.p + other.p)) as value
    from rated as one join rated as other using (lang, term) group by all
), items as (
    select lang, source, 'pair' as part, item, coalesce(value, 0) as value
    from sources join (select lang, source as item from sources) using (lang) left join sums using (lang, source, item)
    where item != source
    union all
    select lang, source, 'term', term, (p - q) * (p - q) // (p + q) from rated where own > 0 and p > q
)
select lang, source, part, item, value::bigint as value,
    (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from items qualify part = 'pair' or rank <= 10
"""

TOP_COLLOCATIONS = r"""
with lowered as (
    select coalesce(lang, 'und') as lang,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
), pieces as (
    select lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') as words
    from lowered
), counts as (
    select lang, words[first:first + size - 1] as words, count(*) as f
    from (select *, unnest(generate_series(1, len(words) - size + 1)) as first from pieces, range(1, 5) as sizes(size))
    group by all
), candidates as (
    select lang, words, f as a from counts where len(words) > 1 and f >= 30
), cuts as (
    select cut.*, one.f as l, other.f as r, (2000000 * a::hugeint // (l + r))::bigint as score
    from (select *, unnest(range(1, len(words))) as k from candidates) as cut
    join counts as one on one.lang = cut.lang and one.words = cut.words[:k]
    join counts as other on other.lang = cut.lang and other.words = cut.words[k + 1:]
    qualify row_number() over (partition by cut.lang, cut.words order by score, k) = 1
), phrases as (
    select *, array_to_string(words, ' ') as phrase from cuts
)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
    phrase, a, l, r, n, score
from phrases join (select lang, sum(f)::bigint as n from counts where len(words) = 1 group by all) using (lang)
where not exists (
    from phrases as longer
    where longer.lang = phrases.lang and len(longer.words) > len(phrases.words) and 100 * longer.a >= 80 * phrases.a
        and contains(' ' || longer.phrase || ' ', ' ' || phrases.phrase || ' '))
qualify rank <= 2000
"""
