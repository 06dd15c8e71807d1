SELECT vec_id, embedding, label FROM embeddings
