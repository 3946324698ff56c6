-- Whether a row's embedding has 64 finite values that are not all zero.
len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
