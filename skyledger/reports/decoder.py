"""Batched greedy decoding with a small transformer that has no bias terms."""

from collections.abc import Mapping, Sequence

import numpy as np

UNKNOWN, END = "<unk>", "<end>"

_HEAD_DIM = 16


class Decoder:
    """A decoder built from a checkpoint's vocabulary and its `embed`, `position` and `<block>.<name>` weights."""

    def __init__(self, vocabulary: Sequence[str], tensors: Mapping[str, np.ndarray]):
        self._pieces = np.array(vocabulary, object)
        self._tokens = {
            token: token_id for token_id, token in reversed(list(enumerate(vocabulary)))
        }
        self._tensors = dict(tensors)
        self._n_blocks = sum(name.endswith(".query") for name in tensors)
        # Deduplicate embeddings so ties go to the lowest token id; matmul rounding could otherwise pick another.
        self._choices = np.sort(
            np.unique(tensors["embed"], axis=0, return_index=True)[1]
        )

    def continue_prompts(self, prompts: Sequence[Sequence[str | None]]) -> list[str]:
        """Generate completions for equal-length prompts, stopping at the end token or the maximum sequence length."""
        token_embed = self._tensors["embed"]
        pos_embed = self._tensors["position"]
        unk_id = self._tokens[UNKNOWN]
        eos_id = self._tokens[END]
        token_ids = np.full((len(prompts), len(pos_embed)), eos_id)
        prompt_len = len(prompts[0])
        token_ids[:, :prompt_len] = [
            [self._tokens.get(token, unk_id) for token in prompt] for prompt in prompts
        ]
        # Cache the keys and values of earlier positions so each step computes only the current position.
        kv_cache = np.empty(
            (
                len(prompts),
                self._n_blocks,
                2,
                token_embed.shape[1] // _HEAD_DIM,
                len(pos_embed),
                _HEAD_DIM,
            )
        )
        batch_indices = np.arange(len(prompts))
        is_active = np.ones(len(prompts), bool)
        output_weights = token_embed[self._choices].T
        for position in range(len(pos_embed) - 1):
            hidden = (
                token_embed[token_ids[batch_indices, position]] + pos_embed[position]
            )
            for block in range(self._n_blocks):
                hidden = self._block(
                    block, hidden, kv_cache[:, block, :, :, : position + 1]
                )
            if position + 1 < prompt_len:
                continue
            next_ids = self._choices[
                (_rms_norm(hidden) @ output_weights).argmax(axis=1)
            ]
            is_active &= next_ids != eos_id
            token_ids[batch_indices[is_active], position + 1] = next_ids[is_active]
            if not is_active.any():
                break
            if is_active.mean() < 0.5:
                batch_indices = batch_indices[is_active]
                kv_cache = kv_cache[is_active]
                is_active = is_active[is_active]
        return [
            "".join(self._pieces[output_ids[output_ids != eos_id]])
            for output_ids in token_ids[:, prompt_len:]
        ]

    def _block(
        self, block: int, hidden: np.ndarray, kv_cache: np.ndarray
    ) -> np.ndarray:
        def project(x: np.ndarray, name: str) -> np.ndarray:
            return x @ self._tensors[f"{block}.{name}"]

        keys = kv_cache[:, 0]
        values = kv_cache[:, 1]
        normed = _rms_norm(hidden)
        qkv = (
            project(normed, name).reshape(len(hidden), -1, _HEAD_DIM)
            for name in ("query", "key", "value")
        )
        query, keys[:, :, -1], values[:, :, -1] = qkv
        attn_scores = (keys @ query[..., None])[..., 0] / np.sqrt(_HEAD_DIM)
        attn_weights = np.exp(attn_scores - attn_scores.max(axis=-1, keepdims=True))
        attn_output = (attn_weights / attn_weights.sum(axis=-1, keepdims=True))[
            :, :, None
        ] @ values
        hidden = hidden + project(attn_output.reshape(hidden.shape), "out")
        return hidden + project(np.maximum(project(_rms_norm(hidden), "up"), 0), "down")


def _rms_norm(values: np.ndarray) -> np.ndarray:
    return values / np.sqrt((values**2).mean(axis=-1, keepdims=True) + 1e-5)
