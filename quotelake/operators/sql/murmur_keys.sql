-- For each row of `to_hash`, the Murmur3 hash h of its text and seed, and the key made from it.
blocks AS (
    SELECT *, octet_length(encode(text)) AS size,
           [('0x' || substr(hex(encode(text)), 2 * i + 1, 2))::HUGEINT FOR i IN range(size)] AS b,
           [b[4 * i + 1] + b[4 * i + 2] * 256 + b[4 * i + 3] * 65536 + b[4 * i + 4] * 16777216
               FOR i IN range(size // 4)]
           || [x + (x // 128) * 4294967040 FOR x IN b[size // 4 * 4 + 1:]] AS words
    FROM to_hash
),
mixed AS (
    SELECT *, [(k * 32768 + k // 131072) * 461845907 % 4294967296
               FOR k IN [w * 3432918353 % 4294967296 FOR w IN words]] AS scrambled
    FROM blocks
),
folded AS (
    SELECT *, xor(size, list_reduce(
        list_prepend(seed::HUGEINT, scrambled),
        lambda a, k: ((xor(a, k) * 8192 + xor(a, k) // 524288) * 5 + 3864292196) % 4294967296
    )) AS h0
    FROM mixed
),
hashed AS (
    SELECT symbol, coin_name,
           xor(h0, h0 // 65536) * 2246822507 % 4294967296 AS h1,
           xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2,
           xor(h2, h2 // 65536) AS h,
           (least(h, 4294967296 - h) % 100000000)::BIGINT AS hashed_key
    FROM folded
)
