SELECT release_id, published_on AS as_of FROM list_releases
