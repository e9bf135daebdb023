-- Reference definition of the conformed feeds, the star and the film profile,
-- written for DuckDB over the raw tables (movie_rows, feed_lines) registered
-- as views. Queries append their own final SELECT to these common tables.
with
flat as (
  select
    id, tituloPincipal,
    try_cast(nullif(regexp_extract(anoLancamento, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') as integer) as anoLancamento,
    try_cast(nullif(regexp_extract(tempoMinutos, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') as integer) as tempoMinutos,
    genero,
    try_cast(nullif(regexp_extract(notaMedia, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') as float) as notaMedia,
    try_cast(nullif(regexp_extract(numeroVotos, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') as integer) as numeroVotos,
    generoArtista, nomeArtista,
    try_cast(nullif(regexp_extract(anoNascimento, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') as integer) as anoNascimento,
    try_cast(nullif(regexp_extract(anoFalecimento, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') as integer) as anoFalecimento,
    file_path,
    try_cast(nullif(regexp_extract(file_path, '/(\d{4})/(\d{2})/(\d{2})/[^/]+$', 1), '') || '-' ||
             regexp_extract(file_path, '/(\d{4})/(\d{2})/(\d{2})/[^/]+$', 2) || '-' ||
             regexp_extract(file_path, '/(\d{4})/(\d{2})/(\d{2})/[^/]+$', 3) as date) as ingest_date
  from movie_rows
  where genero in ('Drama', 'Romance')
),
feed as (
  select file_path, value, modified_at,
    case when json_valid(value) and json_type(value) in ('ARRAY', 'OBJECT') then
      from_json(case when json_type(value) = 'OBJECT' then '[' || value || ']' else value end,
        '[{"id":"BIGINT","title":"VARCHAR","release_date":"VARCHAR","popularity":"DOUBLE","vote_average":"DOUBLE","vote_count":"BIGINT","genre_main":"VARCHAR","genres":"VARCHAR[]","keywords":"VARCHAR[]","cast":[{"name":"VARCHAR","character":"VARCHAR","gender":"BIGINT"}]}]')
    end as batch
  from feed_lines
),
nested_raw as (
  select unnest(batch) as r, file_path from feed where batch is not null
),
nested as (
  select r.id as id, r.title as title, r.release_date as release_date, r.popularity as popularity,
    r.vote_average as vote_average, r.vote_count as vote_count, r.genre_main as genre_main,
    r.genres as genres, r.keywords as keywords, r."cast" as "cast", file_path,
    nullif(regexp_extract(file_path, '/(\d{4})/(\d{2})/(\d{2})/[^/]+$', 1), '') as ingest_year,
    nullif(regexp_extract(file_path, '/(\d{4})/(\d{2})/(\d{2})/[^/]+$', 2), '') as ingest_month,
    nullif(regexp_extract(file_path, '/(\d{4})/(\d{2})/(\d{2})/[^/]+$', 3), '') as ingest_day,
    try_cast(nullif(regexp_extract(file_path, '/(\d{4})/(\d{2})/(\d{2})/[^/]+$', 1), '') || '-' ||
             regexp_extract(file_path, '/(\d{4})/(\d{2})/(\d{2})/[^/]+$', 2) || '-' ||
             regexp_extract(file_path, '/(\d{4})/(\d{2})/(\d{2})/[^/]+$', 3) as date) as ingest_date,
    case
      when regexp_full_match(r.release_date, '\d{4}-\d{2}-\d{2}') then year(try_cast(r.release_date as date))
      when regexp_full_match(r.release_date, '\d{4}-\d{2}') then year(try_cast(r.release_date || '-01' as date))
      when regexp_full_match(r.release_date, '\d{4}') then year(try_cast(r.release_date || '-01-01' as date))
    end::integer as release_year
  from nested_raw
),
movie_cand as (
  select cast(id as varchar) as movie_id, title, genre_main as genre, keywords, 'nested' as source, 0 as feed_rank, ingest_date from nested
  union all
  select id, tituloPincipal, genero, []::varchar[], 'flat', 1, ingest_date from flat
),
dim_movie as (
  select movie_id, title, coalesce(keywords[1], 'sem registro') as keyword, coalesce(genre, 'sem registro') as genre, keywords, source
  from (
    select *, row_number() over (partition by movie_id order by feed_rank, ingest_date desc nulls last,
      genre asc nulls first, title asc nulls first, keywords asc nulls first) as rn
    from movie_cand)
  where rn = 1
),
dim_year as (
  select distinct year, year::bigint as year_id
  from (select anoLancamento as year from flat union all select release_year from nested)
  where year is not null
),
credit_cand as (
  select id as movie_id, nomeArtista as artist, generoArtista as gender from flat
  union all
  select movie_id, m.name, case when m.gender = 1 then 'actress' when m.gender = 2 then 'actor' else 'sem registro' end
  from (select cast(id as varchar) as movie_id, unnest("cast") as m from nested)
),
credits as (
  select movie_id, artist, min(gender) as gender from credit_cand
  where movie_id is not null and artist is not null group by movie_id, artist
),
dim_credit as (
  select movie_id, artist, gender, (row_number() over (order by movie_id, artist))::bigint as credit_id from credits
),
fact_src as (
  select id as movie_id, anoLancamento::bigint as year_id, round(notaMedia, 1)::float as rating, 0.0::double as popularity,
    1 as feed_rank, ingest_date, null::varchar as genre_main
  from flat where id is not null
  union all
  select cast(id as varchar), release_year::bigint, round(vote_average::float, 1)::float, popularity::float::double,
    0, ingest_date, genre_main
  from nested where id is not null
),
fact_keys as (
  select movie_id, year_id, rating, popularity, feed_rank
  from (select *, row_number() over (partition by movie_id, year_id order by feed_rank, ingest_date desc nulls last,
      genre_main asc nulls first, rating asc nulls first, popularity asc nulls first) as rn from fact_src)
  where rn = 1
),
fact_rating as (
  select k.movie_id, k.rating, k.popularity, c.credit_id, k.year_id
  from fact_keys k left join dim_credit c on k.movie_id = c.movie_id
),
credit_counts as (
  select movie_id, count(*) as n_credits, count(*) filter (where gender = 'actress') as n_female,
    count(*) filter (where gender = 'actor') as n_male
  from credits group by movie_id
),
film_profile as (
  select k.movie_id, m.title, m.genre, m.source, m.keywords, k.year_id::integer as year,
    (k.year_id - k.year_id % 10)::integer as decade, k.rating, k.popularity,
    coalesce(c.n_credits, 0)::bigint as n_credits, coalesce(c.n_female, 0)::bigint as n_female,
    coalesce(c.n_male, 0)::bigint as n_male
  from (select *, row_number() over (partition by movie_id order by year_id desc nulls last) as rn from fact_keys) k
  join dim_movie m on m.movie_id = k.movie_id
  left join credit_counts c on c.movie_id = k.movie_id
  where k.rn = 1
)
